"""Removal of word sequences that occur earlier in a corpus.

Fixed blocks of words, side by side, are the reference index; every rolling window of
the same length probes it.  Two equal sequences of at least twice the block's length
less one word share such a hit, so only what surrounds hits is examined further: hits
are extended to exact windows, and overlapping windows make up maximal repeats.

Documents are dealt into chunks, and hashes into buckets.  A chunk sends each hash
once, however often it holds it, so that a passage which all documents share costs
one entry for each chunk and no pairs of documents are formed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chirpflow.llm.texts import words_of

FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Bits of a block's hash that travel; the bucket adds some more.  A hit by
#: chance costs a little work and no error.
SHORT_BITS = 30
LAST = np.iinfo(np.int64).max


def rolling(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` word hashes."""
    size = max(0, len(words) - length + 1)
    total = np.zeros(size, np.uint64)
    for j in range(length):
        total = total * FACTOR + words[j:j + size]
    return total ^ (total >> np.uint64(31))


class Chunk:
    """The words of a chunk's documents, in ascending order of ids (nulls last)."""

    def __init__(self, docs: pa.Table, id_column: str, text: str):
        docs = docs.sort_by([(id_column, "ascending"), (text, "ascending")])
        self.docs = docs
        self.words = [words_of(t.as_py()) for t in docs[text]]
        self.sizes = np.array([len(w) for w in self.words], np.int64)
        digest = xxhash.xxh64_intdigest
        self.hashes = np.fromiter((digest(w) for words in self.words for w in words), np.uint64,
                                  int(self.sizes.sum()))
        self.ends = np.repeat(np.cumsum(self.sizes), self.sizes)
        self.starts = self.ends - np.repeat(self.sizes, self.sizes)
        ids = pc.fill_null(pc.cast(docs[id_column], pa.int64()), LAST).to_numpy()
        self.ids = np.repeat(ids, self.sizes)

    def windows(self, length: int, least_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of the runs inside documents of at least ``least_words`` words."""
        hashes = rolling(self.hashes, length)
        at = np.arange(len(hashes))
        size = self.ends[:len(hashes)] - self.starts[:len(hashes)]
        at = at[(at + length <= self.ends[:len(hashes)]) & (size >= least_words)]
        return at, hashes[at]


def _packed(values: np.ndarray, bucket: np.ndarray, *more: np.ndarray):
    """Yields each bucket with its share of the arrays as bytes, in their order."""
    order = np.argsort(bucket, kind="stable")
    buckets, first = np.unique(bucket[order], return_index=True)
    arrays = [x[order] for x in (values, *more)]
    for b, i, j in zip(buckets.tolist(), first, [*first, len(order)][1:], strict=True):
        yield (b, *(x[i:j].tobytes() for x in arrays))


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)],
                    schema=schema)


def _unpacked(table: pa.Table, column: str, kind) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of packed arrays, and the chunk that each came from."""
    arrays = [np.frombuffer(x.as_py(), kind) for x in table[column]]
    values = np.concatenate(arrays) if arrays else np.zeros(0, kind)
    return values, np.repeat(table["chunk"].to_numpy(), [len(a) for a in arrays])


def remove_repeats(docs: DataFrame, window: int = 20, id_column: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """``docs`` without the words that occur earlier in a run of ``window`` words.

    A run occurs earlier if the same words start in a document of smaller id or
    earlier in the same one; white space doesn't matter.  Runs are judged on the
    input.  New columns: ``kept_text``, the words that stay, joined by one space (null
    for a null text); ``n_words``, ``n_removed`` and ``repeats``, the removed stretches
    as word positions (start, end).  They replace columns of these names.  Ids are integers;
    null ids come last, and rows that repeat an id count in the order of their texts.
    """
    block = window // 2
    new = StructType.fromDDL("kept_text string, n_words long, n_removed long, "
                             "repeats array<struct<start: long, end: long>>")
    docs = docs.drop(*[c for c in docs.columns if c.lower() in {f.name for f in new}])
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunk = F.pmod(F.xxhash64(id_column), F.lit(2 * buckets)).cast("int")
    # The same shuffle of the texts serves all three passes over them.
    dealt = docs.select(chunk.alias("chunk"), F.struct(*docs.columns).alias("doc")).groupBy("chunk")
    to_bucket = pa.schema([("bucket", pa.int32()), ("chunk", pa.int32()), ("hashes", pa.binary())])
    to_chunk = pa.schema([("chunk", pa.int32()), ("hashes", pa.binary())])

    def opened(table: pa.Table) -> Chunk:
        rows = pa.Table.from_batches(
            [pa.RecordBatch.from_struct_array(x) for x in table["doc"].chunks])
        return Chunk(rows, id_column, text)

    def short(hashes: np.ndarray) -> np.ndarray:
        return hashes % np.uint64(buckets << SHORT_BITS)

    def probe(table: pa.Table) -> pa.Table:
        """Sends the chunk's block hashes, flagged if in the index and if found twice."""
        this = opened(table)
        at, hashes = this.windows(block, window)
        keys, place, count = np.unique(short(hashes), return_inverse=True, return_counts=True)
        indexed = np.zeros(len(keys), bool)
        indexed[place[(at - this.starts[at]) % block == 0]] = True
        packed = (keys & np.uint64((1 << SHORT_BITS) - 1)) << np.uint64(2)
        packed |= indexed.astype(np.uint64) << np.uint64(1) | (count > 1).astype(np.uint64)
        number = table["chunk"][0].as_py()
        return _rows([(b, number, data) for b, data in _packed(
            packed.astype("<u4"), (keys >> np.uint64(SHORT_BITS)).astype(np.int64))], to_bucket)

    def match(table: pa.Table) -> pa.Table:
        """Answers each chunk with its hashes that the index holds from another place."""
        values, source = _unpacked(table, "hashes", "<u4")
        order = np.argsort(values, kind="stable")
        values, source = values[order], source[order]
        first = np.flatnonzero(np.diff(values >> 2, prepend=np.uint32(1 << 31)))
        size = np.diff(first, append=len(values))
        flags = np.bitwise_or.reduceat(values & 3, first) if len(first) else first
        hit = np.repeat((flags & 2 > 0) & ((size > 1) | (flags & 1 > 0)), size)
        full = (table["bucket"][0].as_py() << SHORT_BITS) | (values[hit] >> 2).astype("<u8")
        return _rows(list(_packed(full, source[hit])), to_chunk)

    def extend(table: pa.Table, hits: pa.Table) -> pa.Table:
        """Sends whole windows around hits, each once, with the first document of the chunk."""
        if not (table.num_rows and hits.num_rows):
            return _rows([], pa.schema([*to_bucket, ("ids", pa.binary())]))
        this = opened(table)
        at, hashes = this.windows(block, window)
        near = np.zeros(len(this.hashes) + 1, np.int64)
        near[at[np.isin(short(hashes), _unpacked(hits, "hashes", "<u8")[0])] + 1] = 1
        near = np.cumsum(near)
        at, hashes = this.windows(window, window)
        around = near[at + block] > near[at]
        keys, first = np.unique(hashes[around], return_index=True)
        first = np.sort(first)  # in order of documents, whose ids then pack well
        keys, ids = hashes[around][first], this.ids[at[around][first]]
        number = table["chunk"][0].as_py()
        return _rows([(b, number, data, names) for b, data, names in _packed(
            keys, (keys % np.uint64(buckets)).astype(np.int64), ids)],
            pa.schema([*to_bucket, ("ids", pa.binary())]))

    def earliest(table: pa.Table) -> pa.Table:
        """Answers each chunk with the windows that a document of another chunk has earlier."""
        values, source = _unpacked(table, "hashes", "<u8")
        ids, _ = _unpacked(table, "ids", "<i8")
        order = np.lexsort((source, ids, values))
        values, source = values[order], source[order]
        later = np.zeros(len(values), bool)
        later[1:] = values[1:] == values[:-1]
        return _rows(list(_packed(values[later], source[later])), to_chunk)

    def cut(table: pa.Table, known: pa.Table) -> pa.Table:
        """Removes the windows found earlier, in this chunk or another."""
        if not table.num_rows:
            return schema_out.empty_table()
        this = opened(table)
        at, hashes = this.windows(window, window)
        keys, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        earlier = first[place] < np.arange(len(at))
        if known.num_rows:
            earlier |= np.isin(keys, _unpacked(known, "hashes", "<u8")[0])[place]
        change = np.zeros(len(this.hashes) + 1, np.int64)
        change[at[earlier]] += 1
        change[at[earlier] + window] -= 1
        gone = np.cumsum(change)[:-1] > 0
        made, end = [], 0
        for words, null in zip(this.words, this.docs[text].is_null().to_pylist(), strict=True):
            lost = gone[end:end + len(words)]
            end += len(words)
            edges = np.flatnonzero(np.diff(lost, prepend=False, append=False)).reshape(-1, 2)
            kept = [w for w, x in zip(words, lost.tolist(), strict=True) if not x] \
                if len(edges) else words
            made.append((None if null else b" ".join(kept).decode("utf-8", "surrogatepass"),
                         len(words), int(lost.sum()),
                         [{"start": int(a), "end": int(b)} for a, b in edges]))
        columns = [pa.array(c, schema_out.field(f.name).type)
                   for c, f in zip(zip(*made, strict=True), new, strict=True)]
        return pa.table([*this.docs.columns, *columns], schema=schema_out)

    from pyspark.sql.pandas.types import to_arrow_schema

    result = StructType([*docs.schema, *new])
    schema_out = to_arrow_schema(result)
    hits = (dealt.applyInArrow(probe, "bucket int, chunk int, hashes binary")
            .groupBy("bucket").applyInArrow(match, "chunk int, hashes binary"))
    known = (dealt.cogroup(hits.groupBy("chunk"))
             .applyInArrow(extend, "bucket int, chunk int, hashes binary, ids binary")
             .groupBy("bucket").applyInArrow(earliest, "chunk int, hashes binary"))
    return dealt.cogroup(known.groupBy("chunk")).applyInArrow(cut, result)
