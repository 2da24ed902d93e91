"""Near-duplicate groups by SimHash, with pivot distance tables.

Distances to fixed reference fingerprints (pivots) bound the distance of two
fingerprints from below: they differ by at least as many bits as their distances to
any pivot differ.  A table of these distances discards most pairs before the exact
comparison.  Only fingerprints that agree on some part of their bits are compared:
of ``max_distance + 2`` parts, two must be free of differing bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpflow.llm.texts import add_columns
from chirpflow.operators.graph import connected_components

#: Reference fingerprints, drawn once with a fixed seed.
PIVOTS = np.random.default_rng(20).integers(0, 1 << 64, size=12, dtype=np.uint64)
#: Fingerprints that agree on a part and are compared in one task, at most; more
#: of them are linked by shared masks instead, which needs no task to hold them.
COMPARED_AT_ONCE = 8_192
SEED = 42


def simhash(text: str | None, shingle: int) -> int:
    """Signed 64-bit fingerprint of the shingles of ``shingle`` words.

    Only A to Z are lower-cased.  Fewer words count as one shingle; none gives zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    # Shingles are slices of the text with single spaces.
    data = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    starts = [0, *ends]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(data[a:b - 1], SEED) for a, b in zip(starts, ends[shingle - 1:], strict=False)]
    hashes = np.array(hashes or [digest(data, SEED)], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    most = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(most, bitorder="little").view("<i8")[0])


def add_simhash(docs: DataFrame, shingle: int = 3, text: str = "text", keep=None) -> DataFrame:
    """``docs`` with ``simhash``, a signed 64-bit integer."""
    return add_columns(docs, text, "simhash long",
                       lambda: lambda texts: ((simhash(t, shingle),) for t in texts), keep)


def _masks(max_distance: int) -> list[int]:
    """Each mask keeps two of the ``max_distance + 2`` parts of the 64 bits."""
    edges = np.linspace(0, 64, max_distance + 3).astype(int).tolist()
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    return [a | b for a, b in combinations(parts, 2)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def link_group(prints: np.ndarray, max_distance: int) -> np.ndarray:
    """For each fingerprint, the position of the first one that it is linked to, also over others."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    order = np.argsort(table[:, 0], kind="stable")
    prints, table = prints[order], table[order]
    root = np.arange(len(prints))
    left, right = [], []
    for i in range(len(prints) - 1):
        # The first pivot's distances ascend: only a short stretch can be near.
        end = int(np.searchsorted(table[:, 0], table[i, 0] + max_distance, "right"))
        gap = np.abs(table[i + 1:end] - table[i]).max(axis=1, initial=0)
        near = np.flatnonzero(gap <= max_distance) + i + 1
        near = near[np.bitwise_count(prints[near] ^ prints[i]) <= max_distance]
        left.append(np.full(len(near), i))
        right.append(near)
    a, b = (np.concatenate(x) if x else np.zeros(0, int) for x in (left, right))
    while True:
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if np.array_equal(root, before):
            break
    out = np.empty_like(root)
    out[order] = order[root]
    return out


def near_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Edges (``src``, ``dst``) that connect all distinct fingerprints in the column
    ``simhash`` that differ in at most ``max_distance`` bits.

    There are at most as many edges as fingerprints for each part compared: a star
    for each group, not all of its pairs.
    """
    masks = F.array(*[F.lit(_signed(m)).cast("long") for m in _masks(max_distance)])
    keyed = prints.select("simhash", F.posexplode(masks).alias("part", "mask")).select(
        "simhash", "part", F.col("simhash").bitwiseAND(F.col("mask")).alias("agreed"))
    key = ["part", "agreed"]
    groups = keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = keyed.join(groups, key)
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    chunk: Column = F.pmod(F.xxhash64(*key), F.lit(tasks)).alias("chunk")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("part", "ascending"), ("agreed", "ascending"),
                               ("simhash", "ascending")])
        values = table["simhash"].to_numpy()
        part, agreed = table["part"].to_numpy(), table["agreed"].to_numpy()
        new = np.flatnonzero((part[1:] != part[:-1]) | (agreed[1:] != agreed[:-1])) + 1
        src, dst = [], []
        for a, b in zip([0, *new], [*new, len(values)], strict=True):
            group = values[a:b]
            first = link_group(group.view(np.uint64), max_distance)
            linked = first != np.arange(len(group))
            src.append(group[linked])
            dst.append(group[first[linked]])
        return pa.table({"src": np.concatenate(src), "dst": np.concatenate(dst)})

    small = (shared.where(F.col("n") <= COMPARED_AT_ONCE).select(chunk, *key, "simhash")
             .groupBy("chunk").applyInArrow(compare, "src long, dst long"))
    # Fingerprints that are equal but for the same ``max_distance`` bits are all near each other.
    free = F.array(*[F.lit(_signed((1 << 64) - 1 - sum(1 << i for i in bits))).cast("long")
                     for bits in combinations(range(64), max_distance)])
    large = (shared.where(F.col("n") > COMPARED_AT_ONCE).select("simhash").distinct()
             .select("simhash", F.posexplode(free).alias("bits", "mask"))
             .select("simhash", "bits", F.col("simhash").bitwiseAND(F.col("mask")).alias("rest")))
    hubs = large.groupBy("bits", "rest").agg(F.min("simhash").alias("dst"),
                                             F.count(F.lit(1)).alias("n")).where("n > 1")
    stars = (large.join(hubs, ["bits", "rest"]).where("simhash != dst")
             .select(F.col("simhash").alias("src"), "dst"))
    return small.unionByName(stars).distinct()


def group_near_duplicates(docs: DataFrame, max_distance: int = 2, shingle: int = 3,
                          id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``id_column``, ``simhash`` and ``component_id`` of every row of ``docs``.

    Texts are linked if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id that links lead to, the row's own included.
    Texts without a word have fingerprint zero and are linked like others.  Rows with
    a null id take part, but no component is named after them unless it has no other id.
    """
    prints = add_simhash(docs, shingle, text, [id_column]).checkpoint()
    # One row for each different fingerprint: copies meet here, before anything is compared.
    distinct = prints.groupBy("simhash").agg(F.min(id_column).alias("first_id"))
    edges = near_links(distinct.select("simhash"), max_distance).checkpoint()
    linked = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct()
    groups = connected_components(linked, edges).select(F.col("node").alias("simhash"), "comp")
    named = distinct.join(groups, "simhash", "left").withColumn(
        "comp", F.coalesce("comp", "simhash"))
    names = named.groupBy("comp").agg(F.min("first_id").alias("component_id"))
    return prints.join(named.join(names, "comp").select("simhash", "component_id"), "simhash") \
        .select(id_column, "simhash", "component_id")


def keep_one_of_each(docs: DataFrame, max_distance: int = 2, shingle: int = 3,
                     id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without near duplicates: of each group, the text with the smallest id.

    Of rows that repeat an id, one stays.  Rows with a null id stay, as nothing
    tells them apart.
    """
    groups = group_near_duplicates(docs, max_distance, shingle, id_column, text)
    lost = groups.where(F.col(id_column) != F.col("component_id")).select(id_column).distinct()
    left = docs.join(lost, id_column, "left_anti").select(*docs.columns)
    again = groups.groupBy(id_column).count().where(F.col(id_column).isNotNull() & (F.col("count") > 1))
    if again.isEmpty():
        return left
    return left.where(F.col(id_column).isNotNull()).dropDuplicates([id_column]).unionByName(
        left.where(F.col(id_column).isNull()))
