"""Very many small text files: written by tasks, listed by few of them."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.session import qualified_path

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LINES_AT_ONCE = 1024


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as plain Python opens it, or None if it lies on another file system."""
    place = qualified_path(spark, path)
    return place.removeprefix("file:") if place.startswith("file:") else None


def write_text_files(lines: DataFrame, folder: str) -> None:
    """Write each ``value`` as a line of its ``file``, a path below ``folder``.

    All lines of a file must follow one another in one partition.  ``folder`` is a path that every
    executor has mounted.  Tasks write the files themselves, as Hadoop starts a process for each
    new local folder and file to set its permissions.  A file appears as a whole and replaces one
    of the same name, so a repeated write adds nothing.
    """
    def write(rows) -> None:
        for name, group in groupby(rows, key=lambda row: row.file):
            parent, base = os.path.split(f"{folder}/{name}")
            os.makedirs(parent, exist_ok=True)
            # Attempts of one task may run at the same time.
            part = f"{parent}/.part-{os.urandom(8).hex()}"
            with open(part, "w", encoding="utf-8", newline="") as file:
                file.writelines(f"{row.value}\n" for row in group)
            os.replace(part, f"{parent}/{base}")

    lines.select("file", "value").foreachPartition(write)


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each line below ``folder`` as ``value``, with the path of its ``file``; the counterpart of
    ``write_text_files``.

    Tasks list and open the files themselves: opening a small file takes Spark's reader far longer
    than reading it.  As there, names that start with a dot or an underscore are left out.
    """
    def visible(names: list[str]) -> list[str]:
        return [name for name in names if name[0] not in "._"]

    def lines_below(top: str) -> Iterator[tuple[str, bytes]]:
        path = f"{folder}/{top}"
        for parent, folders, names in os.walk(path) if os.path.isdir(path) else [(folder, [], [top])]:
            folders[:] = visible(folders)
            for name in visible(names):
                with open(f"{parent}/{name}", "rb") as file:
                    yield from ((file.name, line.removesuffix(b"\n")) for line in file)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (line for batch in batches for top in batch.column(0).to_pylist() for line in lines_below(top))
        for some in batched(found, LINES_AT_ONCE):
            files, values = zip(*some, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(files), pa.array(values, pa.binary())], ["file", "value"])

    tops = spark.createDataFrame([(name,) for name in visible(os.listdir(folder))], "top string")
    spread = tops.repartition(8 * spark.sparkContext.defaultParallelism, "top")
    return spread.mapInArrow(read, "file string, value binary").withColumn("value", F.col("value").cast("string"))


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Reads started inside list their files in a few tasks for each core.

    By default Spark lists nearly every path in a task of its own, whose result is ten times as
    large as the entry of a small file.
    """
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(before), 8 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)
