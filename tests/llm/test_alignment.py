import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
import sentencepiece
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from chirpflow.llm import alignment


@pytest.fixture(scope="module")
def files(tokenizers_dir):
    return tokenizers_dir("byte_bpe_50k.json"), tokenizers_dir("piece_bpe_32k.model")


def byte_of_letter():
    """The byte that each letter of the byte-level alphabet stands for."""
    pre, found = ByteLevel(), {}
    for code in [*range(0x21, 0x7f), *range(0xa1, 0xad), *range(0xae, 0x100)]:
        found[chr(code)] = code
    spare = iter(range(256, 400))
    for code in range(256):
        if code not in found.values():
            found[chr(next(spare))] = code
    assert pre.decode(["Ġ"]) == " " and found["Ġ"] == 32
    return found


def brute_force(texts, files):
    """All columns from whole texts, with every pair of tokens compared."""
    first, letters = Tokenizer.from_file(files[0]), byte_of_letter()
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=files[1])
    rows, counts = [], Counter()
    for text in texts:
        encoded = first.encode(f" {text or ''}", add_special_tokens=False)
        a = [(i, bytes(letters[c] for c in t)) for i, t in zip(encoded.ids, encoded.tokens, strict=True)]
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
             for i in second.encode(text or "") for p in [second.id_to_piece(i)]]
        if not text or {b"".join(t for _, t in x) for x in (a, b)} != {f" {text}".encode()}:
            rows.append(None)
            continue
        spans = []
        for tokens in (a, b):
            at, found = 0, []
            for i, token in tokens:
                found.append((i, at, at + len(token)))
                at += len(token)
            spans.append(found)
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        ends = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = ";".join("|".join(",".join(str(i) for i, _, e in side if low < e <= high)
                                   for side in spans) for low, high in zip([0, *ends], ends, strict=False))
        rows.append((len(a), len(b), len(ends), links, groups))
        counts.update(links)
    most = defaultdict(int)
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    return [(0, 0, 0, 0, 0, 0, "") if r is None else (
        *r[:3], len(r[3]), sum(counts[x] == most[x[1]] for x in r[3]), sum(counts[x] for x in r[3]),
        sha256(r[4].encode()).hexdigest()) for r in rows]


#: Made up for the test: emoji and scripts that fall apart into bytes, odd white space, the
#: strings of special tokens, a space mark, and texts that start or end with a space.
TEXTS = ["Hello wörld, it's 1234!", "日本語 \U0001f9ff\U0001f600 ꙮ é x", " a  b\n c\t \r\n", "", None, "x ", "\n",
         "<|endoftext|> <s> <0x41> </s>", "no▁mark", "a\x00b \x1c c", "word " * 70, "Hello wörld, it's"]


@pytest.mark.parametrize("frequent", [1, 40, 1 << 19])
def test_equals_brute_force(spark, files, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", frequent)
    draw = random.Random(3)
    bits = ["the", "Straße", "ő", " ", " ", " ", "\n", "語", "\U0001f9ff", "12", "...", "ing", "Qx", "¡"]
    texts = TEXTS + ["".join(draw.choices(bits, k=draw.randrange(60))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                 "doc_id int, text string, N_Best string")
    rows = alignment.align_tokenizers(docs, *files).orderBy("doc_id").collect()
    assert [tuple(r)[2:] for r in rows] == brute_force(texts, files)


def test_groups_and_odd_tables(odd_docs, no_docs, files):
    rows = {r.doc_id: r.groups for r in alignment.token_groups(odd_docs, *files).collect()}
    assert rows[3] == rows[4] == "" and rows[6].count("|") == 1
    assert alignment.align_tokenizers(odd_docs, *files).count() == odd_docs.count()
    assert alignment.align_tokenizers(no_docs, *files).collect() == []
