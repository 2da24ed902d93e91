"""Keep a table of enriched records keyed by status id, newest version wins.

Each micro-batch adds its versions in a folder of its own, which a replay of the
batch overwrites; nothing else is ever rewritten.  Reading the table keeps the latest
version of each id, so the result depends only on the set of versions seen, not on
how or in which order they arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from chirpflow.functions.sentiment import Lexicon
from chirpflow.operators import records
from chirpflow.schemas import RECORD_FIELDS, RECORD_SCHEMA
from chirpflow.session import new_run_dir, use_utc
from chirpflow.sources.tables import read_table, stream_table
from chirpflow.streaming.runner import run_until_caught_up

VERSION_KEY = ["collected_at", "retweet_count", "favorite_count"]


def latest_records(df: DataFrame) -> DataFrame:
    """The latest version of each id; among equal ones, the greatest by its fields."""
    cols = [c for c in df.columns if c != "id_tweet"]
    order = VERSION_KEY + [c for c in RECORD_FIELDS if c not in (*VERSION_KEY, "id_tweet")]
    latest = df.groupBy("id_tweet").agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_r"))
    return latest.select("id_tweet", *[F.col(f"_r.{c}").alias(c) for c in cols])


def add_versions(incoming: DataFrame, target_dir: str, batch_id: int) -> None:
    """Store a batch's records (with collected_at) under its id."""
    latest_records(incoming).write.mode("overwrite").parquet(f"{target_dir}/batch={batch_id}")


def upsert_stream(statuses_stream: DataFrame, lexicon: Lexicon, target_dir: str,
                  checkpoint_dir: str, time_limit: float | None = None) -> None:
    """Merge every micro-batch of enriched records into the target."""
    recs = records.enrich(statuses_stream, lexicon, keep=["collected_at"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        add_versions(batch, target_dir, batch_id)

    writer = recs.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    run_until_caught_up(writer, None, time_limit)


def read_target(spark: SparkSession, target_dir: str) -> DataFrame:
    """The table's current records."""
    fields = StructType([*RECORD_SCHEMA, StructField("collected_at", TimestampType())])
    return latest_records(spark.read.schema(fields).parquet(target_dir).select(*fields.names))


def upsert_enriched_records(spark: SparkSession, data_dir: str, target_dir: str | None = None,
                            time_limit: float | None = None) -> DataFrame:
    """Merge the statuses table into the record table as it lands; return the table."""
    use_utc(spark)
    run = new_run_dir(spark, "upsert")
    target_dir = target_dir or f"{run}/records"
    lex = Lexicon.from_table(read_table(spark, data_dir, "lexicon"))
    upsert_stream(stream_table(spark, data_dir, "statuses"), lex, target_dir,
                  f"{run}/_checkpoints/upsert", time_limit)
    return read_target(spark, target_dir)
