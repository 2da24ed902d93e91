"""Jobs over the topic and the control messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.functions import json_checks as J
from chirpflow.functions.payload import STATUS_OK, decode_base64_text, with_parsed_body
from chirpflow.operators import filters, ranking, records, topic
from chirpflow.plans.common import lexicon, statuses, table
from chirpflow.schemas import RECORD_FIELDS
from chirpflow.session import new_run_dir


def _topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "topic_messages")


def topic_read(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic.topic_read(_topic(spark, data_dir))


def decode_payload(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    return topic.decode_payload(_topic(spark, data_dir), strict)


def parse_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic.parse_payload(_topic(spark, data_dir))


def enriched_records(spark: SparkSession, data_dir: str,
                     languages: Sequence[str] = filters.DEFAULT_LANGUAGES,
                     keywords: Sequence[str] = filters.DEFAULT_KEYWORDS) -> DataFrame:
    return records.enrich(statuses(spark, data_dir), lexicon(spark, data_dir),
                          languages, keywords)


def encode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched records as UTF-8 JSON payloads keyed by id_tweet."""
    return topic.encode_payload(enriched_records(spark, data_dir))


def payload_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records -> JSON bytes -> text -> records, with each row's parse status."""
    envelopes = topic.to_envelopes(enriched_records(spark, data_dir))
    parsed = topic.parse_payload(envelopes)
    return parsed.select(*RECORD_FIELDS, "status")


def window_shard_assign(spark: SparkSession, data_dir: str, window: str = topic.DEFAULT_WINDOW,
                        shards: int = topic.DEFAULT_SHARDS) -> DataFrame:
    return topic.window_shard_assign(_topic(spark, data_dir), window, shards)


def window_shard_batches(spark: SparkSession, data_dir: str, window: str = topic.DEFAULT_WINDOW,
                         shards: int = topic.DEFAULT_SHARDS) -> DataFrame:
    return topic.window_shard_batches(_topic(spark, data_dir), window, shards)


def dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic.dedupe_messages(_topic(spark, data_dir))


def quarantine_bad_payloads(spark: SparkSession, data_dir: str,
                            output_dir: str | None = None) -> DataFrame:
    """Route every message once: parsed records to ``route=good``, messages that
    cannot be decoded or parsed, raw bytes and reason, to ``route=quarantine``.

    One pass over the topic writes both outputs; the quarantine is returned.
    """
    out = output_dir or new_run_dir(spark, "quarantine")
    parsed = with_parsed_body(_topic(spark, data_dir))
    good = parsed["_p.status"] == STATUS_OK
    routed = parsed.select(
        "message_id", "publish_time",
        F.when(~good, F.col("data")).alias("data"),
        F.when(~good, F.col("_p.status")).alias("reason"),
        *[F.col(f"_p.{f}").alias(f) for f in RECORD_FIELDS],
        F.when(good, F.lit("good")).otherwise(F.lit("quarantine")).alias("route"))
    routed.write.mode("errorifexists").partitionBy("route").parquet(out)
    written = "message_id string, publish_time timestamp, data binary, reason string, route string"
    return (spark.read.schema(written).parquet(out).where(F.col("route") == "quarantine")
            .select("message_id", "publish_time", "data", "reason"))


def payload_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per publish day and parse status, with distinct ids."""
    s = topic.parse_status(_topic(spark, data_dir))
    return (s.groupBy(F.to_date("publish_time").alias("day"), "status")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_distinct("message_id").alias("distinct_messages")))


def publish_lag_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    lags = topic.publish_lags(_topic(spark, data_dir))
    return (lags.groupBy(F.to_date("publish_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"), F.min("lag").alias("min_lag"),
                 F.avg("lag").alias("avg_lag"), F.max("lag").alias("max_lag")))


def approx_publish_lag_quantiles(spark: SparkSession, data_dir: str,
                                 accuracy: int = 10_000) -> DataFrame:
    """Exact counts; p50/p95/p99 from a mergeable quantile sketch."""
    lags = topic.publish_lags(_topic(spark, data_dir))
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    agg = (lags.groupBy(F.to_date("publish_time").alias("day"))
           .agg(F.count(F.lit(1)).alias("messages"), q.alias("_q")))
    return agg.select("day", "messages", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))


def decode_control_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base64 control messages decoded leniently, one row per delivery."""
    ev = table(spark, data_dir, "control_events")
    msg = decode_base64_text("data")
    return ev.select("event_id", "event_time", msg.alias("message"),
                     msg.isNotNull().alias("valid"))


def control_run_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs triggered by valid control messages, numbered in time order."""
    decoded = decode_control_events(spark, data_dir).where("valid").dropDuplicates(["event_id"])
    v = J.parse_variant(F.col("message"))
    obj = J.is_object(v)
    action = F.when(obj & (J.variant_type(v, "$.action") == "STRING"),
                    F.try_variant_get(v, "$.action", "string"))
    seconds = F.when(obj & (J.variant_type(v, "$.seconds") == "BIGINT"),
                     F.try_variant_get(v, "$.seconds", "bigint"))
    runs = decoded.select("event_id", "event_time", action.alias("action"),
                          seconds.alias("seconds"))
    ranked = ranking.global_row_number(
        runs, F.to_date("event_time"), [F.col("event_time"), F.col("event_id")], "run")
    return ranked.select("run", "event_id", "event_time", "action", "seconds")
