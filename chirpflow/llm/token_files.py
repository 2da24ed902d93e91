"""Token ids in files that open one short document without reading the rest.

A folder holds files in ascending order of the document ids.  Each document is
one zstandard frame, compressed with a dictionary that all files of the folder
share.  A file is the frames, then an Arrow footer with a row for each document
(its id, the end of its frame, its number of ids) and the type of the stored ids, then the
footer's length and the first 8 bytes of the dictionary's SHA-256.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from chirpflow.llm.tokens import word_encoder

#: The dictionary is trained on about so many texts, each of so many
#: characters at most: long texts gain nothing from it.
SAMPLE_TEXTS, SAMPLE_CHARS = 2_000, 20_000
DICTIONARY_BYTES = 64 * 1024
DICTIONARY = "dictionary.zstd"
ROWS_AT_ONCE = 1024
TAIL_BYTES = 16


def _place(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") \
        else (fs.LocalFileSystem(), path)


def _put(path: str, parts: Iterable[bytes]) -> None:
    """Writes under another name first, so that a reader or a second attempt of
    the same task never meets half a file."""
    files, place = _place(path)
    draft = f"{place}.{uuid.uuid4().hex}"
    with files.open_output_stream(draft) as out:
        for part in parts:
            out.write(part)
    files.move(draft, place)


def id_width(tokenizer: str, end_id: int) -> str:
    """The smallest type that holds ``end_id`` and all ids of the tokenizer."""
    from tokenizers import Tokenizer

    ids = Tokenizer.from_file(tokenizer).get_vocab(with_added_tokens=True).values()
    return "<u2" if max(end_id, *ids) < 1 << 16 else "<u4"


def narrow(ids: bytes, width: str) -> bytes:
    """Unsigned 32-bit ids as ones of the type ``width``."""
    return ids if width == "<u4" else np.frombuffer(ids, "<u4").astype(width).tobytes()


def sample_texts(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """About ``SAMPLE_TEXTS`` texts from all over the table, chosen by a hash of id and text."""
    fit = docs.where(F.length(text).between(1, SAMPLE_CHARS)).select(id_column, text)
    share = SAMPLE_TEXTS / max(fit.count(), 1)
    place = F.pmod(F.xxhash64(id_column, text), F.lit(1 << 40))
    # The limit only matters where many rows are the same.
    return fit.where(place < share * (1 << 40)).select(text).limit(2 * SAMPLE_TEXTS)


def train_dictionary(docs: DataFrame, tokenizer: str, width: str, id_column: str = "doc_id",
                     text: str = "text") -> bytes:
    """A zstandard dictionary for the id arrays of documents, from a bounded sample."""
    def encode(batches):
        encoder = word_encoder(tokenizer)
        for batch in batches:
            ids = encoder(batch.column(0).to_pylist())
            stored = pa.array([narrow(i, width) for i in ids], pa.binary())
            yield pa.RecordBatch.from_arrays([stored], ["ids"])

    sample = sample_texts(docs, id_column, text).mapInArrow(encode, "ids binary").collect()
    arrays = [bytes(r["ids"]) for r in sample]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, arrays).as_bytes()
    except zstandard.ZstdError:  # too few documents to learn from: they serve as they are
        return b"".join(arrays)[:DICTIONARY_BYTES]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Encodes whole texts into ``folder`` and returns one row per file.

    A document is the ids of its text, then ``end_id``; a null or empty text is
    that id alone.  ``folder`` must be reachable by all executors.  Documents lie in
    ascending order of ``id_column`` over the files in order of ``part``, null ids
    first; rows that repeat an id follow one another.  Other columns are ignored.
    An empty table gives no file but the dictionary.
    """
    spark = docs.sparkSession
    width = id_width(tokenizer, end_id)
    dictionary = train_dictionary(docs, tokenizer, width, id_column, text)
    files, place = _place(folder)
    files.create_dir(place, recursive=True)
    _put(f"{folder}/{DICTIONARY}", [dictionary])
    mark = hashlib.sha256(dictionary).digest()[:8]

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        encode, end = word_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compress = zstandard.ZstdCompressor(level=1, dict_data=shared).compress
        names, sizes, ends, total = [], [], [], [0]

        def frames() -> Iterator[bytes]:
            for batch in batches:
                for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                    rows = batch.slice(first, ROWS_AT_ONCE)
                    names.append(rows.column(0))
                    for ids in encode(rows.column(1).to_pylist()):
                        frame = compress(narrow(ids + end, width))
                        sizes.append(len(ids) // 4 + 1)
                        total[0] += len(frame)
                        ends.append(total[0])
                        yield frame
            if names:
                footer = pa.table({"id": pa.chunked_array(names), "end": pa.array(ends, pa.int64()),
                                   "n_ids": pa.array(sizes, pa.int64())}
                                  ).replace_schema_metadata({"width": width})
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, footer.schema) as stream:
                    stream.write_table(footer)
                data = sink.getvalue().to_pybytes()
                yield data
                yield len(data).to_bytes(8, "little") + mark

        written = frames()
        first = next(written, None)
        if first is not None:
            path = f"{folder}/part-{part:06d}.tokens"
            _put(path, (x for some in ([first], written) for x in some))
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [path],
                                              "n_docs": [len(sizes)], "n_ids": [sum(sizes)]})

    files_written = (docs.select(id_column, text).repartitionByRange(id_column)
                     .sortWithinPartitions(id_column)
                     .mapInArrow(write, "part long, path string, n_docs long, n_ids long"))
    # A row for each file: collected once, so that the files are written once.
    return spark.createDataFrame(files_written.collect(), files_written.schema)


class TokenFile:
    """A file of ``write_token_files``; opening it reads the footer alone."""

    def __init__(self, path: str, dictionary: bytes | None = None):
        files, place = _place(path)
        if dictionary is None:
            home, name = _place(f"{path.rpartition('/')[0]}/{DICTIONARY}")
            with home.open_input_stream(name) as source:
                dictionary = source.read()
        self.file = files.open_input_file(place)
        end = self.file.size() - TAIL_BYTES
        tail = self.file.read_at(TAIL_BYTES, end)
        if hashlib.sha256(dictionary).digest()[:8] != tail[8:]:
            raise ValueError(f"{path} was written with another dictionary")
        length = int.from_bytes(tail[:8], "little")
        with pa.ipc.open_stream(self.file.read_at(length, end - length)) as stream:
            self.index = stream.read_all()
        self.width = self.index.schema.metadata[b"width"].decode()
        self.ends = self.index["end"].to_numpy()
        self.sizes = self.index["n_ids"].to_numpy()
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        self.decompress = zstandard.ZstdDecompressor(dict_data=shared).decompress

    def ids(self, k: int) -> np.ndarray:
        """The ids of the document in row ``k`` of ``index``; reads its frame alone."""
        start = int(self.ends[k - 1]) if k else 0
        frame = self.file.read_at(int(self.ends[k]) - start, start)
        return np.frombuffer(self.decompress(frame), self.width)


def read_token_files(spark: SparkSession, files: DataFrame, id_type, id_column: str = "doc_id",
                     ) -> DataFrame:
    """A row for each document in ``files``, as ``write_token_files`` returned them.

    ``start`` is the number of ids of all documents before it, and ``ids`` holds
    its own as little-endian unsigned 32-bit integers.
    """
    rows = files.orderBy("part").collect()  # one row per file
    starts = np.cumsum([0, *(r["n_ids"] for r in rows)])
    schema = StructType([StructField(id_column, id_type), StructField("start", LongType()),
                         StructField("ids", BinaryType())])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                file = TokenFile(path)
                at = start + np.cumsum(file.sizes) - file.sizes
                for first in range(0, len(at), ROWS_AT_ONCE):
                    ks = range(first, min(first + ROWS_AT_ONCE, len(at)))
                    yield pa.RecordBatch.from_arrays([
                        file.index["id"].slice(first, len(ks)).combine_chunks(),
                        pa.array(at[first:first + len(ks)], pa.int64()),
                        pa.array([file.ids(k).astype("<u4").tobytes() for k in ks], pa.binary()),
                    ], names=schema.names)

    if not rows:
        return spark.createDataFrame([], schema)
    listed = [(r["path"], int(s)) for r, s in zip(rows, starts, strict=False)]
    return (spark.createDataFrame(listed, "path string, start long")
            .repartition(len(listed), "start").mapInArrow(read, schema))
