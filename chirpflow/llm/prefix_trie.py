"""Prefix trie of conversations: which opening turns are shared, and what sharing them saves.

Conversations are sorted by their turns and cut into ranges.  Each range numbers its
turns and builds a ternary search tree over the numbers, in which every node stands for
one sequence of opening turns.  Ranges that touch share the nodes along their border;
these are merged afterwards by one pass over the borders in order.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import islice, takewhile

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField,
                               StructType)

from chirpflow.session import new_run_dir

#: Equal conversations whose ids agree but for the last this many travel as one row.
IDS_A_ROW = 4096
#: Turns that one range's tree holds, about; some 500 bytes each in a Python worker.
TURNS_A_RANGE = 500_000
DIGEST = 16
ROWS_AT_ONCE = 20_000
NOTHING = sha256().hexdigest()

#: What a node row holds: the numbers of opening turns, conversations and so on.
SUMS = {"depth": LongType(), "conv_id": LongType(), "n_convs": LongType(),
        "n_children": LongType(), "n_leaves": LongType(), "saved_bytes": LongType(),
        "ends_sha256": StringType()}
#: ``border`` numbers the nodes of a range that the next ranges may hold too, from the root
#: (0) on; ``parent_border`` is the parent's number, if that has one.
PLACE = {"part": IntegerType(), "border": IntegerType(), "parent_border": IntegerType()}
#: A node as one range knows it.  Sums of border nodes leave out other border nodes.
PARTS = StructType([StructField(*f) for f in (PLACE | {
    "turn": BinaryType(), "size": LongType(), "parent_conv_id": LongType()} | SUMS).items()])
#: Border nodes after the merge; only the first of equal ones has ``depth`` and the sums.
MERGED = StructType([StructField(*f) for f in (PLACE | SUMS).items()])


class TernaryTree:
    """Nodes in parallel lists; node 0 is the root, and parents come before their children.

    The children of a node form a binary search tree by turn number: ``child`` is its
    top, ``lower`` and ``higher`` its branches.
    """

    def __init__(self):
        self.turn, self.parent, self.depth, self.size = [-1], [-1], [0], [0]
        self.child, self.lower, self.higher = [-1], [-1], [-1]

    def add(self, parent: int, turn: int, size: int) -> int:
        for column, value in ((self.turn, turn), (self.parent, parent), (self.size, size),
                              (self.depth, self.depth[parent] + 1), (self.child, -1),
                              (self.lower, -1), (self.higher, -1)):
            column.append(value)
        return len(self.turn) - 1

    def insert(self, turns: list[int], sizes: list[int]) -> int:
        """The node of a sequence of turn numbers, made if it is new."""
        node = 0
        for turn, size in zip(turns, sizes, strict=True):
            links, at = self.child, node
            while (below := links[at]) >= 0 and self.turn[below] != turn:
                links, at = (self.lower if turn < self.turn[below] else self.higher), below
            if below < 0:
                below = links[at] = self.add(node, turn, size)
            node = below
        return node

    def path(self, node: int) -> list[int]:
        """The nodes from the root to ``node``."""
        found = [node]
        while found[-1]:
            found.append(self.parent[found[-1]])
        return found[::-1]


def medians_first(n: int) -> Iterator[int]:
    """The numbers below ``n``, each range's middle before its halves."""
    ranges = deque([(0, n)])
    while ranges:
        low, high = ranges.popleft()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += ((low, middle), (middle + 1, high))


def distinct_sequences(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """(turn digests, sizes, conversations, smallest id, digest of the ids) for each sequence.

    Rows hold these for blocks of ids, with the ids as text.  They come sorted by sequence
    and id, so equal conversations need no memory.
    """
    last = None
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS_AT_ONCE):
            columns = (c.to_pylist() for c in batch.slice(first, ROWS_AT_ONCE).columns)
            for key, sizes, n_convs, conv_id, ids in zip(*columns, strict=True):
                if last and key == last[0]:
                    last[2] += n_convs
                    last[4].update(f",{ids}".encode())
                else:
                    if last:
                        yield tuple(last)
                    last = [key, sizes, n_convs, conv_id, sha256(ids.encode())]
    if last:
        yield tuple(last)


def range_nodes(part: int, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows of ``PARTS`` for the conversations of one range."""
    found = list(distinct_sequences(batches))
    if not found:
        return
    digests = [[k[i:i + DIGEST] for i in range(0, len(k), DIGEST)] for k, *_ in found]
    words = sorted({d for ds in digests for d in ds})
    number = {d: i for i, d in enumerate(words)}
    tree = TernaryTree()
    ends = [0] * len(found)
    for i in medians_first(len(found)):
        ends[i] = tree.insert([number[d] for d in digests[i]], found[i][1])

    nodes = len(tree.turn)
    convs, smallest, hashes = [0] * nodes, [None] * nodes, [NOTHING] * nodes
    for node, (_, _, n, conv_id, ids) in zip(ends, found, strict=True):
        convs[node], smallest[node], hashes[node] = n, conv_id, ids.hexdigest()
    borders = {node: i for i, node in enumerate(dict.fromkeys(
        tree.path(ends[0]) + tree.path(ends[-1])))}
    children, leaves, saved = [0] * nodes, [0] * nodes, [0] * nodes
    for node in range(nodes - 1, 0, -1):
        up = tree.parent[node]
        convs[up] += convs[node]
        if smallest[up] is None or smallest[node] < smallest[up]:
            smallest[up] = smallest[node]
        if node not in borders:
            children[up] += 1
            leaves[node] = leaves[node] or 1
            saved[node] += (convs[node] - 1) * tree.size[node]
            leaves[up] += leaves[node]
            saved[up] += saved[node]

    def row(node: int) -> tuple:
        up, border = tree.parent[node], borders.get(node)
        above = borders.get(up)
        return (part, border, above, None if border is None or not node else words[tree.turn[node]],
                tree.size[node], smallest[up] if node and above is None else None,
                tree.depth[node], smallest[node], convs[node], children[node], leaves[node], saved[node], hashes[node])

    yield from map(row, range(nodes))


def merge_borders(rows: Iterable[dict]) -> Iterator[tuple]:
    """Rows of ``MERGED`` from the border nodes of all ranges, in the order of the ranges.

    Equal nodes follow each other but for nodes below them, so the open path is all
    that must be remembered.
    """
    path: list[dict] = []

    def close() -> Iterator[tuple]:
        node = path.pop()
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_bytes"] += (node["n_convs"] - 1) * node["size"]
        if path:
            path[-1]["n_children"] += 1
            for sums in ("n_leaves", "saved_bytes"):
                path[-1][sums] += node[sums]
        (part, border, above), *others = node["places"]
        yield (part, border, above, node["depth"], node["conv_id"], node["n_convs"],
               node["n_children"], node["n_leaves"], node["saved_bytes"], node["ends_sha256"])
        for place in others:
            yield (*place, None, node["conv_id"], None, None, None, None, None)

    for row in rows:
        place = (row["part"], row["border"], row["parent_border"])
        same = path[row["depth"]] if len(path) > row["depth"] else None
        if same and same["turn"] == row["turn"]:
            for sums in ("n_convs", "n_children", "n_leaves", "saved_bytes"):
                same[sums] += row[sums]
            same["conv_id"] = min(same["conv_id"], row["conv_id"])
            if row["ends_sha256"] != NOTHING:
                same["ends_sha256"] = row["ends_sha256"]
            same["places"].append(place)
            continue
        while len(path) > row["depth"]:
            yield from close()
        path.append(row | {"places": [place]})
    while path:
        yield from close()


def to_batches(rows: Iterable[tuple], schema: StructType) -> Iterator[pa.RecordBatch]:
    fields = to_arrow_schema(schema)
    rows = iter(rows)
    for part in takewhile(bool, (list(islice(rows, ROWS_AT_ONCE)) for _ in iter(int, 1))):
        columns = zip(*part, strict=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(columns, fields, strict=True)], schema=fields)


def build_prefix_trie(conversations: DataFrame, turns: str = "turns",
                      conv_id: str = "conv_id") -> DataFrame:
    """One row for each distinct sequence of opening turns, the empty one included.

    ``conversations`` has one row each, with a whole number ``conv_id`` and ``turns``,
    an array of structs with ``role`` and ``text``.  A null role or text is an empty one,
    null turns are none, other columns are ignored, and a conversation without an id is
    left out.  Equal conversations all count; no conversations give no rows.

    Returns, for the first ``depth`` turns of conversation ``conv_id`` (the smallest that
    starts with them): ``parent_conv_id``, the same for one turn less (null for the root);
    ``n_convs``, the conversations that start so; ``n_children``; ``n_leaves``, the
    sequences from here on that nothing continues; ``saved_bytes``, the UTF-8 bytes of
    text from here on that need not be stored or computed again; ``ends_sha256``, a digest
    of the ids of those that end here, ascending with commas between.
    """
    spark = conversations.sparkSession

    def filled(turn, name):
        return F.coalesce(turn[name].cast("string"), F.lit(""))

    def digest(turn):
        role = filled(turn, "role")
        return F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role,
                              filled(turn, "text")).cast("binary"))

    listed = F.coalesce(F.col(turns), F.array())
    keyed = conversations.where(F.col(conv_id).isNotNull()).select(
        F.unhex(F.array_join(F.transform(listed, digest), "")).alias("key"),
        F.transform(listed, lambda t: F.octet_length(filled(t, "text"))).alias("sizes"),
        F.col(conv_id).cast("long").alias("conv_id"))
    keyed = keyed.groupBy("key", F.expr(f"conv_id div {IDS_A_ROW}")).agg(
        F.first("sizes").alias("sizes"), F.count("*").alias("n_convs"),
        F.min("conv_id").alias("conv_id"), F.array_join(F.sort_array(
            F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")).select(
                "key", "sizes", "n_convs", "conv_id", "ids")
    folder = new_run_dir(spark, "prefix-trie")
    keyed.write.parquet(f"{folder}/keys")
    keyed = spark.read.parquet(f"{folder}/keys")
    total = keyed.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0

    # Equal keys share a range, where the ids of equal conversations are hashed as they pass.
    keyed.repartitionByRange(1 + total // TURNS_A_RANGE, "key").sortWithinPartitions(
        "key", "conv_id").mapInArrow(
            lambda batches: to_batches(range_nodes(TaskContext.get().partitionId(), batches), PARTS),
            PARTS).write.parquet(f"{folder}/parts")
    parts = spark.read.schema(PARTS).parquet(f"{folder}/parts")

    # Two paths a range, so one task reads them all without holding them.
    parts.where("border is not null").coalesce(1).sortWithinPartitions("part", "border").mapInArrow(
        lambda batches: to_batches(merge_borders(r for b in batches for r in b.to_pylist()), MERGED),
        MERGED).write.parquet(f"{folder}/borders")
    borders = spark.read.schema(MERGED).parquet(f"{folder}/borders")

    nodes = parts.where("border is null").select(
        "part", "parent_border", "parent_conv_id", *SUMS).unionByName(
            borders.where("depth is not null").drop("border"), allowMissingColumns=True)
    above = borders.select("part", F.col("border").alias("parent_border"),
                           F.col("conv_id").alias("border_conv_id"))
    return nodes.join(above, ["part", "parent_border"], "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "border_conv_id").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256")
