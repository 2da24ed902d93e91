"""Batch and streaming readers for the project's Parquet tables.

Every read declares its schema, so a missing or retyped column fails fast
instead of being guessed, and streaming and batch reads see the same types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chirpflow.schemas import TABLE_SCHEMAS


#: Files that one micro-batch takes, so that a run with a time limit makes progress
#: through a backlog instead of starting one huge batch again and again.
FILES_PER_TRIGGER = 1_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """Streaming read of one table (a Parquet file or a folder of them).

    The path is given as a one-character glob so that a table stored as a
    single file streams the same way as a folder of part files.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(data_dir, name)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


def read_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "statuses")


def read_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lexicon")


def read_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_messages")
