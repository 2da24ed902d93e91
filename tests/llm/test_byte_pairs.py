import random
from base64 import b64decode

import numpy as np
import pytest
import tiktoken

from chirpflow.llm import byte_pairs


@pytest.fixture(scope="module")
def ranks(tokenizers_dir):
    return tokenizers_dir("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def whole(ranks):
    """The library's ids of a whole text."""
    with open(ranks, "rb") as lines:
        tokens = {b64decode(t): int(i) for t, i in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN, mergeable_ranks=tokens,
                                 special_tokens={})
    return lambda text: encoding.encode_ordinary(text or "")


def made_up_texts(n):
    """Invented texts that put every kind of boundary near the edge of a chunk."""
    draw = random.Random(5)
    bits = ["don't", "'re", " ", "  ", "\n", "\n\n ", "\t", "x", "Übung", "日本語", "12", "!?", "\U0001f600",
            "a" * 90, " " * 70, "\x1c", "՘", "."]
    return ["".join(draw.choices(bits, k=draw.randrange(400))) for _ in range(n)]


def ids_of(rows):
    return [np.frombuffer(r.token_ids, "<u4").tolist() for r in rows]


@pytest.mark.parametrize(("chunk", "overlap"), [(64, 40), (200, 100)])
def test_chunks_give_the_ids_of_whole_texts(spark, ranks, whole, monkeypatch, chunk, overlap):
    monkeypatch.setattr(byte_pairs, "CHUNK", chunk)
    texts = made_up_texts(150)
    one = byte_pairs.encoder(ranks)
    monkeypatch.setattr(byte_pairs, "OVERLAP", overlap)
    met = 0
    for text in texts:
        cuts = [text[i:i + chunk] for i in range(0, len(text), chunk)]
        parts = []
        for i, cut in enumerate(cuts):
            after = cuts[i + 1][:overlap] if i + 1 < len(cuts) else ""
            ids, left = one.encode_chunk(i, len(cut), cut + after)
            parts.append({"ids": ids, "left": left})
        met += sum(p["ids"] is not None for p in parts)
        assert np.frombuffer(one.join(parts), "<u4").tolist() == whole(text)
    assert met > 100


def test_long_texts_through_spark(spark, ranks, whole):
    texts = ["the cat's 12 hats,\n\n  and so on. " * 5000, "a" * 100_000, "日本語" * 30_000, "short", "", None]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts * 2)],
                                 "doc_id int, text string, Token_IDs int")
    rows = byte_pairs.decode_texts(byte_pairs.encode_texts(docs, ranks), ranks).orderBy("doc_id").collect()
    assert ids_of(rows) == [whole(t) for t in texts * 2]
    assert [bytes(r.decoded).decode() for r in rows] == [t or "" for t in texts * 2]


def test_odd_and_empty_tables(odd_docs, no_docs, ranks, whole):
    rows = byte_pairs.encode_texts(odd_docs, ranks).collect()
    assert len(rows) == odd_docs.count()
    assert ids_of(rows) == [whole(r.text) for r in rows]
    assert byte_pairs.encode_texts(no_docs, ranks).collect() == []
