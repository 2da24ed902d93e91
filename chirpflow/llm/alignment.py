"""How the tokens of a byte-level BPE line up with those of a SentencePiece model.

Both encode a space and then the text.  Where tokens of both end at the same byte, they cut it
into groups; tokens whose bytes overlap are linked.  Tokenizers report character spans,
which give the coarse cuts; where several tokens share a character, their own bytes refine them.

No token joins a space to what stands before it, nor a full stop to a letter, so a text falls
into words with their leading space, and marks.  Each is aligned once and remembered.
How often the whole corpus links two ids is counted first.  The counts of frequent pairs go to
every task, and rare pairs, which are spread thinly, are joined.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.llm.texts import ROWS_AT_ONCE, add_columns
from chirpflow.session import new_run_dir

#: Pairs whose counts are sent to every task, at most: those with at least this share of links.
FREQUENT_PAIRS = 1 << 19
#: Bytes of aligned words that a Python worker remembers before it starts afresh, about.
REMEMBERED = 300 << 20
SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
#: A letter and a mark that no token joins, and where words start: there, and at a space or
#: line feed that follows neither white space nor all else.
LETTER, MARK = "[A-Za-zÀ-ÖØ-öø-ÿ]", r"[.,!?;:*$%&#|<>()\"]"
FILLER = " a"
LETTER_MARK = re.compile(LETTER + MARK)
WORD_START = re.compile(rf"(?<=\S)(?=[ \n])(?!\s+\Z)|(?<={LETTER})(?={MARK})")

_loaded: dict[tuple[str, str], Aligner] = {}


class Aligner:
    """Aligns the words of texts and remembers them.

    ``byte_file`` is a byte-level BPE of the tokenizers library, ``piece_file`` a
    SentencePiece model that adds a space, falls back to bytes and changes no characters.
    """

    def __init__(self, byte_file: str, piece_file: str):
        import sentencepiece
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.bytewise = Tokenizer.from_file(byte_file)
        self.bytewise.encode_special_tokens = True
        self.model = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self.n_pieces = len(self.model)
        pieces = [self.model.id_to_piece(i) for i in range(self.n_pieces)]
        # An invented sample: letters that usual normalisers change, and outer spaces.
        if (self.bytewise.normalizer or self.model.normalize(" ﬁ Ａ  ")
                != f"{SPACE * 2}ﬁ{SPACE}Ａ{SPACE * 2}" or any(
                    SPACE in p.lstrip(SPACE) or LETTER_MARK.search(p)
                    for i, p in enumerate(pieces) if self.is_text(i))):
            raise ValueError("the tokenizers change characters or join words")
        self.piece_bytes = TokenBytes([bytes([int(p[3:5], 16)]) if self.model.is_byte(i)
                                       else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)])
        # The alphabet writes printable bytes as themselves and the others, in order, from 256 on.
        letters = sorted(ByteLevel.alphabet(), key=ord)
        plain = [c for c in letters if ord(c) < 256]
        others = sorted(set(range(256)) - {ord(c) for c in plain})
        as_byte = {c: ord(c) for c in plain} | dict(zip(letters[len(plain):], others, strict=True))
        self.byte_bytes = TokenBytes([bytes(as_byte.get(c, 0) for c in self.bytewise.id_to_token(i))
                                      for i in range(self.bytewise.get_vocab_size())])
        self.pair_type = np.dtype("<u4" if self.n_pieces * len(self.byte_bytes.sizes) < 1 << 32 else "<i8")
        #: What ``look_up`` tells of each word, or None where it has nothing to tell.
        self.words: dict[str, tuple[str, bytes, int] | None] = {}
        self.held = 0

    def is_text(self, piece: int) -> bool:
        return not any(kind(piece) for kind in (
            self.model.is_byte, self.model.is_control, self.model.is_unknown))

    def look_up(self, texts: Sequence[str | None]) -> Iterator[tuple[str, bytes, int]]:
        """Groups, links and number of byte-level tokens of each text; nothing of those whose
        bytes a tokenizer can't give back."""
        if self.held > REMEMBERED:
            self.words, self.held = {}, 0
        split = [WORD_START.split(f" {t}") if t else [] for t in texts]
        new = set().union(*split).difference(self.words)
        # White space at the end could mix with the next word's, and marks stand after a letter.
        apart = {w for w in new if w[-1].isspace()}
        marks = {w for w in new - apart if w[0] not in " \n"}
        self.add(list(new - apart - marks))
        self.add([w for mark in marks for w in (mark, FILLER)])
        for word in apart:
            self.add([word])
        for words in split:
            found = list(map(self.words.__getitem__, words))
            if not found or None in found:
                yield "", b"", 0
            else:
                groups, links, tokens = zip(*found, strict=True)
                yield ";".join(groups), b"".join(links), sum(tokens)

    def add(self, words: list[str]) -> None:
        """Aligns words in one text after a filler, or, if its bytes aren't given back, those
        words that can be."""
        if not words:
            return
        text = "".join([FILLER, *words])
        data = text.encode()
        by_bytes = self.bytewise.encode(text, add_special_tokens=False)
        by_pieces = self.model.encode(data[1:], return_type="offset_mapping")
        a, b = np.array(by_bytes.ids, np.int64), np.array(by_pieces["ids"], np.int64)
        if self.byte_bytes.join(a) == self.piece_bytes.join(b) == data:
            starts, ends = pairs_of(by_bytes.offsets)
            if len(data) > len(text):
                codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
                width = 1 + (codes > 0x7f) + (codes > 0x7ff) + (codes > 0xffff)
                place = np.append(0, np.cumsum(width))
                starts, ends = place[starts], place[ends]
            # Spans of pieces are in bytes and leave out the space that the model adds.
            self.align([FILLER, *words], a, b, token_ends(starts, ends, self.byte_bytes.sizes[a]),
                       token_ends(*pairs_of(by_pieces["offsets"]) + 1, self.piece_bytes.sizes[b]))
        elif len(words) > 1:
            self.add(words[:len(words) // 2])
            self.add(words[len(words) // 2:])
        else:
            self.words[words[0]] = None

    def align(self, words: list[str], a: np.ndarray, b: np.ndarray, ends_a: np.ndarray,
              ends_b: np.ndarray) -> None:
        """Groups and links of words, from the ids in their joined text and where they end."""
        word_ends = np.cumsum([len(w.encode()) for w in words])
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        # Each token of the one kind is linked to those of the other from where it starts on.
        first = np.searchsorted(ends_b, np.append(0, ends_a[:-1]), "right")
        n = np.searchsorted(ends_b, ends_a) - first + 1
        of_a = np.repeat(np.arange(len(a)), n)
        of_b = np.arange(len(of_a)) - np.repeat(np.cumsum(n) - n - first, n)
        links = (a[of_a] * self.n_pieces + b[of_b]).astype(self.pair_type).tobytes()
        size = self.pair_type.itemsize
        link_ends = (np.searchsorted(ends_a[of_a], word_ends, "right") * size).tolist()
        tokens = np.diff(np.searchsorted(ends_a, word_ends, "right"), prepend=0).tolist()

        # Ids in the order of their groups, each with the mark that follows it.
        marks = np.concatenate([np.isin(ends_a, cuts) * 1, np.isin(ends_b, cuts) * 2
                                + np.isin(ends_b, word_ends)])
        group = np.concatenate([np.searchsorted(cuts, ends_a) * 2, np.searchsorted(cuts, ends_b) * 2 + 1])
        order = np.argsort(group, kind="stable")
        ids = map(str, np.concatenate([a, b])[order].tolist())
        groups = "".join(chain.from_iterable(zip(
            ids, map(",|;\n".__getitem__, marks[order].tolist()), strict=True))).split("\n")[:-1]
        self.words.update((w, (g, links[start:end], n)) for w, g, start, end, n in zip(
            words, groups, [0, *link_ends[:-1]], link_ends, tokens, strict=True))
        self.held += 350 * len(words) + sum(map(len, groups)) + len(links)


class TokenBytes:
    """What each id of a vocabulary stands for."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.sizes = np.array([len(t) for t in tokens])

    def join(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def pairs_of(spans: list[tuple[int, int]]) -> np.ndarray:
    """All starts, and all ends."""
    return np.fromiter(chain.from_iterable(spans), np.int64, 2 * len(spans)).reshape(-1, 2).T


def token_ends(starts: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The byte where each token ends: that of its span, unless it shares a character with
    the next token or has no span of its own; then as many bytes on as it has itself."""
    known = np.flatnonzero((starts < ends) & (ends <= np.append(starts[1:], ends[-1])))
    before = np.searchsorted(known, np.arange(len(ends)), "right")
    reached = np.cumsum(sizes)
    return reached + np.append(0, ends[known] - reached[known])[before]


def aligner(byte_file: str, piece_file: str) -> Aligner:
    """The aligner, which stays with the Python worker."""
    key = byte_file, piece_file
    if key not in _loaded:
        _loaded[key] = Aligner(*key)
    return _loaded[key]


def token_groups(docs: DataFrame, byte_file: str, piece_file: str, text: str = "text",
                 keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with ``groups``: ids of both tokenizers between shared ends, as ``1,2|3;4|5,6``.

    Null and empty texts, and those with characters that a tokenizer doesn't give back, have
    an empty one.  ``keep`` names the columns to carry along; a column ``groups`` is replaced.
    """
    return add_columns(docs, text, "groups string", lambda: lambda texts: (
        (groups,) for groups, *_ in aligner(byte_file, piece_file).look_up(texts)), keep)


def summed(pairs: list[np.ndarray], n: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs in order, and the sum of ``n`` for each."""
    found, at = np.unique(np.concatenate(pairs), return_inverse=True)
    return found, np.bincount(at, np.concatenate(n), len(found)).astype(np.int64)


def count_pairs(texts: DataFrame, pair_type: np.dtype) -> DataFrame:
    """(pair, n) for all pairs of ids in ``links``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE * 8):
                links = b"".join(batch.column(0).slice(first, ROWS_AT_ONCE * 8).to_pylist())
                new, times = np.unique(np.frombuffer(links, pair_type), return_counts=True)
                pairs, n = summed([pairs, new.astype(np.int64)], [n, times])
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

    return texts.select("links").mapInArrow(run, "pair long, n long").groupBy("pair").agg(
        F.sum("n").alias("n"))


def frequent_totals(pair_type: np.dtype, pairs: np.ndarray, counts: np.ndarray, best: np.ndarray):
    """A function from links to (most usual ones, sum of the counts, links not in ``pairs``)."""
    # A pair above all others, so that every search ends at one.
    pairs = np.append(pairs, np.iinfo(np.int64).max)

    def totals(rows: list[bytes]) -> Iterator[tuple[int, int, np.ndarray | None]]:
        for row in rows:
            links = np.frombuffer(row, pair_type).astype(np.int64)
            at = np.searchsorted(pairs, links)
            known = pairs[at] == links
            at = at[known]
            yield (int(np.count_nonzero(best[at])), int(counts[at].sum()),
                   None if len(at) == len(links) else links[~known])

    return totals


def align_tokenizers(docs: DataFrame, byte_file: str, piece_file: str, text: str = "text",
                     keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with how its tokens line up, and how usual its links are in all of ``docs``.

    Adds the numbers of tokens (``n_a`` of ``byte_file``, ``n_b`` of ``piece_file``), of groups
    and of links; ``n_best``, the links that are the most usual ones of their second id, ties
    included; ``count_sum``, over its links, how often all texts together link the two ids;
    and ``groups_sha256``, the digest of ``groups`` as in ``token_groups``.

    Texts without groups have zeros and an empty digest, and count nowhere.  Repeated rows all
    count and stay.  Columns of ``docs`` with the names of new ones, in any case, are replaced.
    """
    spark, model = docs.sparkSession, aligner(byte_file, piece_file)
    pair_type, n_pieces, folder = model.pair_type, model.n_pieces, new_run_dir(spark, "alignment")
    names = ["n_a", "n_b", "n_groups", "n_links"]
    kept = [c for c in docs.columns if c.lower() not in {*names, "n_best", "count_sum", "groups_sha256"}
            and (keep is None or c in keep)]

    def align(texts: list[str | None]) -> Iterator[tuple]:
        for groups, links, n_a in aligner(byte_file, piece_file).look_up(texts):
            n = groups.count(";") + 1 if groups else 0
            yield (n_a, groups.count(",") + 2 * n - n_a, n, len(links) // pair_type.itemsize,
                   sha256(groups.encode()).hexdigest() if n else "", links)

    add_columns(docs.select(F.struct(*kept).alias("doc"), F.col(text).alias("text")), "text",
                ", ".join(f"{n} long" for n in names) + ", groups_sha256 string, links binary",
                lambda: align, ["doc"]).withColumn("row", F.monotonically_increasing_id()).write.option(
                    "compression", "zstd").parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    count_pairs(texts, pair_type).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    # One row for each id of the second vocabulary.
    second = F.col("pair") % n_pieces
    most = F.broadcast(pairs.groupBy(second.alias("second")).agg(F.max("n").alias("most")))
    pairs = pairs.join(most, second == F.col("second")).select(
        "pair", "n", (F.col("n") == F.col("most")).alias("best"))

    total = pairs.agg(F.sum("n")).first()[0] or 0
    # At most FREQUENT_PAIRS can have this share of all links.
    frequent = pairs.where(F.col("n") * FREQUENT_PAIRS >= total).toArrow().sort_by("pair")
    known = [c.to_numpy() for c in frequent.columns]
    add_columns(texts, "links", "n_best long, count_sum long, rare array<long>",
                lambda: frequent_totals(pair_type, *known),
                ["row", "doc", *names, "groups_sha256"]).write.parquet(f"{folder}/totals")
    totals = spark.read.parquet(f"{folder}/totals")
    rare = totals.select("row", F.explode("rare").alias("pair")).join(pairs, "pair").groupBy("row").agg(
        F.count_if("best").alias("rare_best"), F.sum("n").alias("rare_sum"))
    return totals.join(rare, "row", "left").select(
        *[F.col("doc")[c].alias(c) for c in kept], *names,
        (F.col("n_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"), "groups_sha256")
