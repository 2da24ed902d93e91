"""Packing of token ids into training windows by the sum-of-squares rule.

What is left of a document after its full windows goes into one of the partly
filled windows, or a new one.  An array counts the partly filled windows at each
level of fill, and the document goes where the sum of the squared counts becomes
least (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006).
This keeps windows of every fill at hand, so that most documents stay whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from chirpflow.llm.tokens import word_encoder

#: Texts encoded at a time.
ROWS_AT_ONCE = 1024


class Packer:
    """Packs (document, ids) in the order given; ``add`` and ``finish`` yield pieces.

    A piece is (document, start, ids, sequence, offset).  ``grain`` is the width
    of a level in tokens: a window with less room than that is topped up from the
    next document.
    """

    def __init__(self, window: int, grain: int, first_sequence: int = 0):
        self.window, self.grain, self.next_sequence = window, grain, first_sequence
        self.levels = -(-window // grain)
        self.count = np.zeros(self.levels + 1, dtype=np.int64)
        self.open: list[list[list]] = [[] for _ in range(self.levels + 1)]
        self.nearly_full: list[list] = []

    def _close(self, pieces: list) -> Iterator[tuple]:
        at = 0
        for document, start, ids in pieces:
            yield document, start, ids, self.next_sequence, at
            at += len(ids)
        self.next_sequence += 1

    def _level(self, size: int) -> int:
        """From 1 for a hardly filled window; ``levels`` for one to be topped up."""
        return max(1, size // self.grain) if size <= self.window - self.grain else self.levels

    def _put(self, pieces: list) -> None:
        size = sum(len(ids) for *_, ids in pieces)
        level = self._level(size)
        if level == self.levels:
            self.nearly_full.append(pieces)
        else:
            self.open[level].append(pieces)
            self.count[level] += 1

    def add(self, document, ids: np.ndarray) -> Iterator[tuple]:
        start = 0
        while self.nearly_full and start < len(ids):
            pieces = self.nearly_full.pop()
            room = self.window - sum(len(x) for *_, x in pieces)
            if room:
                pieces.append((document, start, ids[start:start + room]))
                start += room
            if sum(len(x) for *_, x in pieces) < self.window:
                self.nearly_full.append(pieces)
                break
            yield from self._close(pieces)
        while len(ids) - start >= self.window:
            yield from self._close([(document, start, ids[start:start + self.window])])
            start += self.window
        if start < len(ids):
            rest = (document, start, ids[start:])
            self._put([*self._choose(len(ids) - start), rest])

    def _choose(self, size: int) -> list:
        """The pieces of the partly filled window to use, taken from its level."""
        step = -(-size // self.grain)
        best, change = 0, 2 * self.count[min(step, self.levels - 1)] + 1
        from_levels = np.flatnonzero(self.count[: self.levels - step + 1])
        if len(from_levels):
            to = from_levels + step
            gain = np.where(to >= self.levels, 1 - 2 * self.count[from_levels],
                            2 * (self.count[to] - self.count[from_levels]) + 2)
            k = len(gain) - 1 - int(np.argmin(gain[::-1]))  # among equals, the fullest
            if gain[k] <= change:
                best = int(from_levels[k])
        fits = best and sum(len(x) for *_, x in self.open[best][-1]) + size <= self.window
        if not fits:
            return []
        self.count[best] -= 1
        return self.open[best].pop()

    def finish(self) -> Iterator[tuple]:
        """Windows that are still partly filled, fullest first, topped up from the
        emptiest.  The rest, less than one window, is cut into powers of two."""
        left = sorted([*self.nearly_full, *(w for level in self.open for w in level)],
                      key=lambda pieces: sum(len(x) for *_, x in pieces))
        spare: list = []
        while left:
            pieces = left.pop()
            room = self.window - sum(len(x) for *_, x in pieces)
            while room and (spare or left):
                spare = spare or left.pop(0)
                document, start, ids = spare.pop()
                # The tail of the piece moves, so that its head keeps its start.
                if len(ids) > room:
                    spare.append((document, start, ids[:-room]))
                    start, ids = start + len(ids) - room, ids[-room:]
                pieces.append((document, start, ids))
                room -= len(ids)
            if room == 0:
                yield from self._close(pieces)
                if spare and not left:
                    left, spare = [spare], []
            else:
                yield from self._in_powers_of_two(pieces)

    def _in_powers_of_two(self, pieces: list) -> Iterator[tuple]:
        size = sum(len(x) for *_, x in pieces)
        queue = pieces[::-1]
        while size:
            room = 1 << (size.bit_length() - 1)
            size -= room
            part = []
            while room:
                document, start, ids = queue.pop()
                if len(ids) > room:
                    queue.append((document, start + room, ids[room:]))
                    ids = ids[:room]
                part.append((document, start, ids))
                room -= len(ids)
            yield from self._close(part)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, window: int = 4096,
                   grain: int = 64, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents' token ids as pieces that fill sequences of ``window`` ids.

    Each document is the ids of its whole text by the ``tokenizer`` file, then
    ``end_id``; a null or empty text is that id alone.  One row per piece: the id
    column, ``start`` and ``length`` of the piece in its document, ``ids`` as
    little-endian unsigned 32-bit integers, ``doc_tokens``, ``sequence_id`` and
    ``offset``, the place in the sequence.  Every sequence is full, but for the
    last few of each Spark partition, whose lengths are powers of two; none
    needs padding.  Partitions are packed apart, without a shuffle.  Repeated rows are
    packed as often as they occur; other columns are ignored.
    """
    schema = StructType([StructField(id_column, docs.schema[id_column].dataType, True)] + [
        StructField("start", LongType()), StructField("length", LongType()),
        StructField("ids", BinaryType()), StructField("doc_tokens", LongType()),
        StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = word_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        packer = Packer(window, grain, TaskContext.get().partitionId() << 40)
        made: list[tuple] = []
        kind = None

        def written() -> pa.RecordBatch:
            documents, starts, ids, sequences, offsets = zip(*made, strict=True)
            columns = [pa.array([d for d, _ in documents], type=kind), pa.array(starts, pa.int64()),
                       pa.array(map(len, ids), pa.int64()),
                       pa.array([x.tobytes() for x in ids], pa.binary()),
                       pa.array([n for _, n in documents], pa.int64()),
                       pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64())]
            made.clear()
            return pa.RecordBatch.from_arrays(columns, names=schema.names)

        for batch in batches:
            kind = batch.column(0).type
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(first, ROWS_AT_ONCE)
                for name, data in zip(part.column(0).to_pylist(),
                                      encode(part.column(1).to_pylist()), strict=True):
                    ids = np.frombuffer(data + end, "<u4")
                    made.extend(packer.add((name, len(ids)), ids))
                if made:
                    yield written()
        made.extend(packer.finish())
        if made:
            yield written()

    return docs.select(id_column, text).mapInArrow(run, schema)
