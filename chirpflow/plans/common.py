"""Shared inputs for the jobs: tables read with declared schemas, in UTC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chirpflow.functions.sentiment import Lexicon
from chirpflow.session import use_utc
from chirpflow.sources.tables import read_table


def statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "statuses")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)


def lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    return Lexicon.from_table(read_table(spark, data_dir, "lexicon"))
