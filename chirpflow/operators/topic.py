"""Topic operators: decode, parse, window and shard, batch, deduplicate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpflow.functions.payload import (
    STATUS_OK, decode_body, encode_record, parse_record, with_parsed_body)
from chirpflow.schemas import RECORD_FIELDS, RECORD_SCHEMA

DEFAULT_WINDOW = "1 minute"
DEFAULT_SHARDS = 4
PERSONAL_FIELDS = ("user_location", "user_description", "longitude", "latitude")


def topic_read(df: DataFrame) -> DataFrame:
    """Envelopes with their event time: the broker's publish time."""
    return df.select("message_id", "publish_time", "data",
                     F.col("publish_time").alias("event_time"))


def decode_payload(df: DataFrame, strict: bool = False) -> DataFrame:
    """Decoded body and a validity flag; strict mode fails on invalid UTF-8."""
    body = decode_body("data", strict)
    return df.select("message_id", "publish_time", body.alias("body"),
                     body.isNotNull().alias("valid"))


def parse_payload(df: DataFrame) -> DataFrame:
    """Envelopes to records with a parse status; bad rows keep their text."""
    parsed = with_parsed_body(df.select("message_id", "publish_time", "data"))
    return parsed.select("message_id", "publish_time", "_p.*")


def parse_status(df: DataFrame) -> DataFrame:
    """Envelopes with only their parse status (no field extraction kept)."""
    return with_parsed_body(df).withColumn("status", F.col("_status")) \
        .drop("_body", "_v", "_status", "_p")


def encode_payload(records: DataFrame) -> DataFrame:
    return records.select("id_tweet", encode_record().alias("data"))


def to_envelopes(records: DataFrame, publish_time: Column | None = None) -> DataFrame:
    """Records to envelopes keyed by id_tweet, published now unless given."""
    when = publish_time if publish_time is not None else F.current_timestamp()
    return records.select(F.col("id_tweet").alias("message_id"), when.alias("publish_time"),
                          encode_record().alias("data"))


def shard_of(message_id: Column, shards: int) -> Column:
    """message_id read as a decimal integer, modulo ``shards``; null otherwise."""
    numeric = F.when(message_id.rlike("^[0-9]+$"), message_id.try_cast("decimal(38,0)"))
    return F.pmod(numeric, F.lit(shards)).cast("int")


def window_shard_assign(df: DataFrame, window: str = DEFAULT_WINDOW,
                        shards: int = DEFAULT_SHARDS) -> DataFrame:
    """Tag every message with its tumbling publish-time window and its shard."""
    return tag_decoded(decode_payload(df), window, shards)


def tag_decoded(df: DataFrame, window: str = DEFAULT_WINDOW,
                shards: int = DEFAULT_SHARDS) -> DataFrame:
    """``window_shard_assign`` for messages that have their decoded body."""
    w = F.window("publish_time", window)
    return df.select(
        "message_id", "publish_time", "body",
        w.start.alias("window_start"), w.end.alias("window_end"),
        shard_of(F.col("message_id"), shards).alias("shard_id"))


def window_shard_batches(df: DataFrame, window: str = DEFAULT_WINDOW,
                         shards: int = DEFAULT_SHARDS) -> DataFrame:
    """One batch per (window, shard): every message as (body, publish_time),
    ordered by publish_time, then body with nulls first.

    A batch is bounded by the traffic of one window in one shard; raise the
    shard count to keep batches small.
    """
    return batches_of(window_shard_assign(df, window, shards))


def batches_of(tagged: DataFrame) -> DataFrame:
    """Batches of messages that have their window and shard."""
    grouped = tagged.groupBy("window_start", "window_end", "shard_id").agg(
        F.sort_array(F.collect_list(F.struct("publish_time", "body"))).alias("_items"))
    return grouped.select(
        "window_start", "window_end", "shard_id",
        F.transform("_items", lambda x: F.struct(
            x["body"].alias("body"), x["publish_time"].alias("publish_time"))).alias("batch"))


def without_personal_details(df: DataFrame) -> DataFrame:
    """Decoded messages that hold a record, without its author's place and description.

    The body becomes a record in wire order, so that fields it does not know are gone too.
    """
    parsed = with_parsed_body(df, data="body", body="body").where(F.col("_p.status") == STATUS_OK)
    fields = [F.lit(None).cast(f.dataType).alias(f.name) if f.name in PERSONAL_FIELDS
              else F.col(f"_p.{f.name}").alias(f.name) for f in RECORD_SCHEMA]
    return parsed.select("message_id", "publish_time", *fields).select(
        "message_id", "publish_time", encode_record().cast("string").alias("body"))


def dedupe_messages(df: DataFrame) -> DataFrame:
    """One row per message_id (redeliveries are identical rows)."""
    return df.dropDuplicates(["message_id"])


def publish_lags(df: DataFrame) -> DataFrame:
    """Parsed 'ok' messages, one per id, with lag = publish_time - created_at (s)."""
    parsed = parse_payload(dedupe_messages(df)).where(F.col("status") == STATUS_OK)
    created = F.try_to_timestamp(F.col("created_at"), F.lit("yyyy-MM-dd HH:mm:ss"))
    lag = (F.unix_micros(F.col("publish_time")) - F.unix_micros(created)) / F.lit(1e6)
    return (parsed.select("message_id", "publish_time", created.alias("_created"),
                          lag.alias("lag"))
            .where(F.col("_created").isNotNull()))


RECORD_COLUMNS = RECORD_FIELDS
