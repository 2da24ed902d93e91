"""The warehouse table: one current record per status, partitioned by day.

Days are rewritten as a whole, but only those that a batch changes: the days where its
records belong now, and those where older versions of them stood.  A snapshot lists the
folders that make up the table, in one small file that appears all at once, so readers see
a batch completely or not at all, and an interrupted batch leaves no trace.  Rewritten days
are made of files of the size that Spark aims at, so the table never fills up with small ones.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.functions.payload import STATUS_OK, with_parsed_body
from chirpflow.operators.records import TIME_TEXT_FORMAT
from chirpflow.session import new_run_dir, path_exists, use_utc
from chirpflow.sources.tables import stream_table
from chirpflow.streaming.runner import run_until_caught_up

COLUMNS = {
    "day": "date", "id_tweet": "string", "created_at": "timestamp", "cleaned_tweet": "string",
    "polarity": "double", "subjectivity": "double", "user_location": "string",
    "user_description": "string", "user_followers_count": "bigint", "longitude": "double",
    "latitude": "double", "retweet_count": "bigint", "favorite_count": "bigint",
    "publish_time": "timestamp"}
#: What is stored: also the message, which decides between equal publish times.
STORED = ", ".join(f"{c} {t}" for c, t in (COLUMNS | {"message_id": "string"}).items())
REJECTED = "message_id string, publish_time timestamp, data binary, reason string"
NO_ID = "no_id"


def typed_records(parsed: DataFrame) -> DataFrame:
    """Parsed messages as rows of the table; a time that isn't one gives a null day."""
    created = F.try_to_timestamp("created_at", F.lit(TIME_TEXT_FORMAT))
    rows = parsed.withColumn("created_at", created).withColumn("day", F.to_date("created_at"))
    return rows.select(*COLUMNS, "message_id")


def latest(rows: DataFrame) -> DataFrame:
    """The row of each status from its last message."""
    others = [c for c in rows.columns if c != "id_tweet"]
    return rows.groupBy("id_tweet").agg(F.max_by(
        F.struct(*others), F.struct("publish_time", "message_id")).alias("_row")).select(
            "id_tweet", "_row.*")


def snapshot(spark: SparkSession, table_dir: str) -> tuple[int, list[str]]:
    """Number and folders of the current snapshot; (-1, []) for a new table."""
    if not path_exists(spark, f"{table_dir}/snapshots"):
        return -1, []
    listed = spark.read.schema("folders array<string>, number bigint").parquet(f"{table_dir}/snapshots")
    last = listed.agg(F.max("number")).first()[0]
    return (-1, []) if last is None else (last, listed.where(F.col("number") == last).first().folders)


def read_folders(spark: SparkSession, table_dir: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], STORED)
    names = [*COLUMNS, "message_id"]
    return (spark.read.schema(STORED).option("basePath", f"{table_dir}/days")
            .parquet(*[f"{table_dir}/days/{f}" for f in folders]).select(*names))


def read_warehouse(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current rows.  Filters on ``day`` skip the other days' files."""
    return read_folders(spark, table_dir, snapshot(spark, table_dir)[1]).drop("message_id")


def merge(incoming: DataFrame, table_dir: str) -> bool:
    """Puts rows into the table where they are newer than what it holds.

    Returns whether anything changed.  One writer at a time may merge into a table; merging
    the same rows again, or older ones, changes nothing.
    """
    spark, version = incoming.sparkSession, f"version={uuid.uuid4().hex}"
    number, folders = snapshot(spark, table_dir)
    held = read_folders(spark, table_dir, folders).select(
        "id_tweet", F.struct("publish_time", "message_id").alias("held"), F.col("day").alias("old_day"))
    changes = f"{table_dir}/changes/{version}"
    newer = F.col("held").isNull() | (F.struct("publish_time", "message_id") > F.col("held"))
    latest(incoming).join(held, "id_tweet", "left").where(newer).withColumn(
        "moved", F.col("held").isNotNull()).drop("held").write.parquet(changes)
    changed = spark.read.schema(f"{STORED}, old_day date, moved boolean").parquet(changes)

    # As many rows as there are days, at most.
    days = changed.select(F.explode(F.expr(
        "if(moved, array(day, old_day), array(day))")).alias("day")).distinct()
    touched = {f"day={row.day or '__HIVE_DEFAULT_PARTITION__'}" for row in days.collect()}
    if not touched:
        return False
    kept = [f for f in folders if f.split("/")[1] not in touched]
    rewritten = read_folders(spark, table_dir, [f for f in folders if f not in kept])
    rows = rewritten.join(changed.select("id_tweet"), "id_tweet", "left_anti").unionByName(
        changed.drop("old_day", "moved"))
    # Rebalancing gives a large day several writers and merges small ones.
    rows.hint("rebalance", "day").write.partitionBy("day").parquet(f"{table_dir}/days/{version}")
    present = spark.read.schema(STORED).parquet(f"{table_dir}/days/{version}").select("day").distinct()
    kept += [f"{version}/day={row.day or '__HIVE_DEFAULT_PARTITION__'}" for row in present.collect()]
    spark.createDataFrame([(kept,)], "folders array<string>").coalesce(1).write.mode("append").parquet(
        f"{table_dir}/snapshots/number={number + 1}")
    return True


def load_topic(topic_stream: DataFrame, table_dir: str, checkpoint_dir: str,
               time_limit: float | None = None) -> None:
    """Merges new messages of a topic into the table and sets the others aside with a reason.

    A batch that is repeated after a failure changes nothing that it had already done.
    """
    load_name = f"load={uuid.uuid5(uuid.NAMESPACE_URL, checkpoint_dir).hex}"

    def load(batch: DataFrame, batch_id: int) -> None:
        parsed = with_parsed_body(batch).select("message_id", "publish_time", "data", "_p.*").withColumn(
            "reason", F.when(F.col("status") != STATUS_OK, F.col("status")).when(
                F.col("id_tweet").isNull(), F.lit(NO_ID))).persist()
        try:
            parsed.where("reason is not null").select(
                "message_id", "publish_time", "data", "reason").write.mode("overwrite").parquet(
                    f"{table_dir}/rejects/{load_name}/batch={batch_id}")
            merge(typed_records(parsed.where("reason is null")), table_dir)
        finally:
            parsed.unpersist()

    writer = topic_stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint_dir)
    run_until_caught_up(writer, None, time_limit)


def read_rejects(spark: SparkSession, table_dir: str) -> DataFrame:
    """Messages that could not be loaded, each once."""
    rejects = spark.read.schema(REJECTED).parquet(f"{table_dir}/rejects")
    return rejects.select("message_id", "publish_time", "data", "reason").dropDuplicates(["message_id"])


def load_warehouse_records(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                           checkpoint_dir: str | None = None,
                           time_limit: float | None = None) -> DataFrame:
    """Load the topic into the warehouse table; return its current rows.

    Pass the same folders again to go on where the last run ended.
    """
    use_utc(spark)
    table_dir = table_dir or f"{new_run_dir(spark, 'warehouse')}/records"
    load_topic(stream_table(spark, data_dir, "topic_messages"), table_dir,
               checkpoint_dir or f"{table_dir}/_checkpoint", time_limit)
    return read_warehouse(spark, table_dir)
