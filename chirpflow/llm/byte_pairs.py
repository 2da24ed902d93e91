"""Byte-level BPE ids of texts of any length, encoded in overlapping chunks.

A byte-level BPE first splits a text by a pattern and then merges the bytes of each
match, so it can start at any place where a match starts.  Long texts are cut into chunks
that go to different tasks.  Each chunk overlaps the next by some characters, and there
both look for the place where splitting comes to the same boundary wherever in the overlap it
started.  They meet at that place, and each chunk encodes what lies between its two.
"""

from __future__ import annotations

import os
from base64 import b64decode
from collections.abc import Iterable, Sequence
from unicodedata import category

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.llm.texts import add_columns

#: The split pattern of the usual 50,000-entry byte vocabularies.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
           r"|\s+(?!\S)|\s+")
#: Characters of a chunk, and of its overlap with the next.
CHUNK, OVERLAP = 32_768, 512
#: Characters at both ends of an overlap where a match may be cut short.
MARGIN = 8

_loaded: dict[tuple[str, str], ByteEncoder] = {}


class ByteEncoder:
    """Encodes by a file of ranks: a base64 token and its id on each line."""

    def __init__(self, path: str, pattern: str):
        import regex
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {b64decode(token): int(i) for token, i in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(os.path.basename(path), pat_str=pattern,
                                          mergeable_ranks=ranks, special_tokens={})
        self.tokens = {i: token for token, i in ranks.items()}
        self.match = regex.compile(pattern).match

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; a null text has none."""
        return np.array(self.encoding.encode_ordinary(text or ""), "<u4").tobytes()

    def decode(self, ids: bytes | None) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))

    def meeting_place(self, overlap: str) -> int | None:
        """The first boundary that splitting reaches from every start before it.

        It follows no white space, as its split depends on what comes next, and no
        character so new that libraries may class it differently.
        """
        reached = 0
        for at in range(len(overlap) - MARGIN):
            if category(overlap[at]) == "Cn":
                return None
            if at >= MARGIN and reached <= at and not overlap[at - 1].isspace():
                return at
            found = self.match(overlap, at)
            reached = max(reached, found.end() if found else at + 1)
        return None

    def encode_chunk(self, number: int, size: int, text: str) -> tuple[bytes | None, str | None]:
        """(ids, None) of what this chunk encodes, or (None, text) if it meets no neighbour.

        ``text`` is the chunk's own ``size`` characters and its overlap with the next.
        """
        first = self.meeting_place(text[:OVERLAP]) if number else 0
        last = self.meeting_place(text[size:]) if len(text) > size else 0
        part = text[first or 0:size + (last or 0)]
        return (None, part) if first is None or last is None else (self.encode(part), None)

    def join(self, parts: Iterable[dict]) -> bytes:
        """Ids of a text from its chunks; those that met no neighbour are encoded together."""
        out, waiting = [], []
        for part in [*parts, {"ids": b"", "left": None}]:
            if part["ids"] is None:
                waiting.append(part["left"])
            else:
                if waiting:
                    out.append(self.encode("".join(waiting)))
                    waiting = []
                out.append(part["ids"])
        return b"".join(out)


def encoder(path: str, pattern: str = PATTERN) -> ByteEncoder:
    """The encoder, which stays with the Python worker."""
    if (path, pattern) not in _loaded:
        _loaded[path, pattern] = ByteEncoder(path, pattern)
    return _loaded[path, pattern]


def encode_texts(docs: DataFrame, ranks: str, text: str = "text",
                 keep: Sequence[str] | None = None, pattern: str = PATTERN) -> DataFrame:
    """``docs`` with ``token_ids``, little-endian unsigned 32-bit integers in one binary.

    ``ranks`` is the path of the vocabulary and ``keep`` names the columns to carry along, all
    by default.  Null and empty texts have no ids; strings of special tokens are ordinary text.
    Repeated rows all stay.  A column ``token_ids`` of ``docs``, in any case, is replaced.

    ``pattern`` may look ahead but not behind, and only matches of white space may depend
    on what follows.
    """
    kept = [c for c in docs.columns
            if c.lower() != "token_ids" and (keep is None or c in keep)]
    is_long = F.coalesce(F.length(text) > CHUNK, F.lit(False))
    short = add_columns(docs.where(~is_long), text, "token_ids binary",
                        lambda: lambda texts: ((encoder(ranks, pattern).encode(t),) for t in texts),
                        kept)

    parts = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))
    chunks = docs.where(is_long).select(
        F.monotonically_increasing_id().alias("row"), F.struct(*kept).alias("doc"),
        parts.alias("parts")).select("row", "doc", F.posexplode(F.transform("parts", lambda p, i: F.struct(
            F.length(p).alias("size"),
            F.concat(p, F.coalesce(F.left(F.get("parts", i + 1), F.lit(OVERLAP)), F.lit(""))).alias("text")
        ))).alias("chunk", "part")).select(
            "row", "chunk", F.when(F.col("chunk") == 0, F.col("doc")).alias("doc"),
            F.struct("chunk", "part.*").alias("part")).repartition("row", "chunk")
    encoded = add_columns(
        chunks, "part", "ids binary, left string",
        lambda: lambda ps: [encoder(ranks, pattern).encode_chunk(*p.values()) for p in ps],
        ["row", "chunk", "doc"], rows=16)
    whole = encoded.groupBy("row").agg(
        F.max_by("doc", -F.col("chunk")).alias("doc"),
        F.sort_array(F.collect_list(F.struct("chunk", "ids", "left"))).alias("parts"))
    long = add_columns(whole, "parts", "token_ids binary",
                       lambda: lambda rows: ((encoder(ranks, pattern).join(r),) for r in rows),
                       ["doc"], rows=1)
    return short.unionByName(long.select(*[F.col("doc")[c].alias(c) for c in kept], "token_ids"))


def decode_texts(encoded: DataFrame, ranks: str, ids: str = "token_ids",
                 keep: Sequence[str] | None = None) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes of its ids one after the other.

    Null ids give no bytes, and an id outside the vocabulary raises KeyError.  The bytes need not
    be UTF-8: ids cut from a longer row may start or end inside a character.
    """
    return add_columns(encoded, ids, "decoded binary",
                       lambda: lambda rows: ((encoder(ranks).decode(r),) for r in rows), keep)
