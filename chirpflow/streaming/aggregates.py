"""Streaming aggregates that count every row, however late it arrives.

A watermark would bound state but drop rows that arrive after it, and
statuses here can reach the collector days late.  These jobs therefore keep
no streaming state: each micro-batch writes its partial aggregate under its
batch id (overwrite, so a replayed batch replaces itself), and the result is
the merge of all partials, read when asked for.  Partials are small, the
merge is a partial aggregation, and late rows simply land in a later batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.functions.sentiment import Lexicon
from chirpflow.operators import filters, records, topic
from chirpflow.operators.sequences import sessions
from chirpflow.session import new_run_dir, use_utc
from chirpflow.sources.tables import read_table, stream_table
from chirpflow.streaming.runner import run_until_caught_up


def write_partials(stream: DataFrame, partial: Callable[[DataFrame], DataFrame],
                   partials_dir: str, checkpoint_dir: str,
                   time_limit: float | None = None) -> None:
    """Run ``partial`` on every micro-batch and store it under the batch id."""
    def save(batch: DataFrame, batch_id: int) -> None:
        partial(batch).write.mode("overwrite").parquet(f"{partials_dir}/batch={batch_id}")

    writer = stream.writeStream.foreachBatch(save).option("checkpointLocation", checkpoint_dir)
    run_until_caught_up(writer, None, time_limit)


def read_partials(spark: SparkSession, partials_dir: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(partials_dir)


def _tracked(stream: DataFrame) -> DataFrame:
    return filters.filter_track(filters.filter_language(stream))


def mention_partial(batch: DataFrame) -> DataFrame:
    return (batch.groupBy(F.window("created_at", "1 minute").start.alias("window_start"),
                          "id_str").agg(F.count(F.lit(1)).alias("n")))


def mention_counts(partials: DataFrame) -> DataFrame:
    per_id = partials.groupBy("window_start", "id_str").agg(F.sum("n").alias("n"))
    return per_id.groupBy("window_start").agg(
        (F.col("window_start") + F.expr("INTERVAL 1 MINUTE")).alias("window_end"),
        F.sum("n").alias("statuses"), F.count(F.lit(1)).alias("distinct_ids")) \
        .select("window_start", "window_end", "statuses", "distinct_ids")


def stream_mention_counts(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                          time_limit: float | None = None) -> DataFrame:
    """Per-minute tracked statuses over posting time, late rows included."""
    use_utc(spark)
    run = run_dir or new_run_dir(spark, "mention-counts")
    write_partials(_tracked(stream_table(spark, data_dir, "statuses")), mention_partial,
                   f"{run}/partials", f"{run}/_checkpoint", time_limit)
    return mention_counts(read_partials(
        spark, f"{run}/partials", "window_start timestamp, id_str string, n bigint"))


def sliding_partial(batch: DataFrame) -> DataFrame:
    w = F.window("_event_time", "10 minutes", "1 minute")
    return batch.groupBy(w.start.alias("window_start"), w.end.alias("window_end")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("polarity").alias("pol_sum"),
        F.count("polarity").alias("pol_n"))


def sliding_sentiment(partials: DataFrame) -> DataFrame:
    agg = partials.groupBy("window_start", "window_end").agg(
        F.sum("n").alias("statuses"), F.sum("pol_sum").alias("_s"), F.sum("pol_n").alias("_n"))
    return agg.select("window_start", "window_end", "statuses",
                      F.when(F.col("_n") > 0, F.col("_s") / F.col("_n")).alias("avg_polarity"))


def stream_sliding_sentiment(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                             time_limit: float | None = None) -> DataFrame:
    """Ten-minute windows every minute of tracked volume and mean polarity."""
    use_utc(spark)
    run = run_dir or new_run_dir(spark, "sliding-sentiment")
    lex = Lexicon.from_table(read_table(spark, data_dir, "lexicon"))
    recs = records.enrich(stream_table(spark, data_dir, "statuses"), lex)
    recs = recs.withColumn("_event_time", F.to_timestamp("created_at", "yyyy-MM-dd HH:mm:ss"))
    write_partials(recs, sliding_partial, f"{run}/partials", f"{run}/_checkpoint", time_limit)
    return sliding_sentiment(read_partials(
        spark, f"{run}/partials",
        "window_start timestamp, window_end timestamp, n bigint, pol_sum double, pol_n bigint"))


def activity_partial(batch: DataFrame) -> DataFrame:
    return batch.select(F.col("user.id_str").alias("user_id"), "id_str", "created_at") \
        .dropDuplicates(["user_id", "id_str"])


def stream_user_sessions(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                         gap_minutes: int = 30, time_limit: float | None = None) -> DataFrame:
    """Author sessions split by more than ``gap_minutes`` of silence."""
    use_utc(spark)
    run = run_dir or new_run_dir(spark, "sessions")
    write_partials(stream_table(spark, data_dir, "statuses"), activity_partial,
                   f"{run}/partials", f"{run}/_checkpoint", time_limit)
    activity = read_partials(spark, f"{run}/partials",
                             "user_id string, id_str string, created_at timestamp")
    return sessions(activity.dropDuplicates(["user_id", "id_str"]), gap_minutes)


def stream_dedupe_messages(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                           watermark: str | None = None,
                           time_limit: float | None = None) -> DataFrame:
    """Pass each message id through once.

    Without ``watermark`` the dedupe state keeps every id (use the RocksDB
    state store at scale) and no redelivery can pass twice however late.
    With a watermark on publish_time the state is bounded, which is exact
    only when redeliveries and late messages stay within it.
    """
    use_utc(spark)
    run = run_dir or new_run_dir(spark, "dedupe-stream")
    stream = stream_table(spark, data_dir, "topic_messages")
    if watermark:
        deduped = stream.withWatermark("publish_time", watermark) \
            .dropDuplicatesWithinWatermark(["message_id"])
    else:
        deduped = stream.dropDuplicates(["message_id"])
    writer = (deduped.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{run}/_checkpoint"))
    run_until_caught_up(writer, f"{run}/messages", time_limit)
    return spark.read.schema("message_id string, publish_time timestamp, data binary") \
        .parquet(f"{run}/messages")


def stream_window_shard_batches(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                                window: str = topic.DEFAULT_WINDOW,
                                shards: int = topic.DEFAULT_SHARDS,
                                time_limit: float | None = None) -> DataFrame:
    """Per-window, per-shard batches of a topic stream, late messages included.

    Each micro-batch stores its messages with their window and shard; batches are put
    together when read.  A window may still grow as long as messages arrive for it.
    """
    use_utc(spark)
    run = run_dir or new_run_dir(spark, "batches-stream")
    write_partials(stream_table(spark, data_dir, "topic_messages"),
                   lambda batch: topic.window_shard_assign(batch, window, shards),
                   f"{run}/partials", f"{run}/_checkpoint", time_limit)
    return topic.batches_of(read_partials(
        spark, f"{run}/partials", "publish_time timestamp, body string, window_start timestamp, "
        "window_end timestamp, shard_id int"))
