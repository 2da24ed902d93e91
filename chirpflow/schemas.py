"""Declared schemas.  Nothing in the library infers a schema from data."""

from __future__ import annotations

from pyspark.sql import types as T

USER_SCHEMA = T.StructType([
    T.StructField("id_str", T.StringType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("followers_count", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
])

COORDINATES_SCHEMA = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("coordinates", T.ArrayType(T.DoubleType())),
])

# One collected status, nested like the platform's status object.
STATUS_SCHEMA = T.StructType([
    T.StructField("id_str", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("collected_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("retweeted", T.BooleanType()),
    T.StructField("user", USER_SCHEMA),
    T.StructField("coordinates", COORDINATES_SCHEMA),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("favorite_count", T.LongType()),
])

STATUS_COLUMNS = [f.name for f in STATUS_SCHEMA.fields]

# The enriched record, in wire order.
RECORD_SCHEMA = T.StructType([
    T.StructField("id_tweet", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("cleaned_tweet", T.StringType()),
    T.StructField("sentiment", T.ArrayType(T.DoubleType())),
    T.StructField("polarity", T.DoubleType()),
    T.StructField("subjectivity", T.DoubleType()),
    T.StructField("user_location", T.StringType()),
    T.StructField("user_description", T.StringType()),
    T.StructField("user_followers_count", T.LongType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("favorite_count", T.LongType()),
])

RECORD_FIELDS = [f.name for f in RECORD_SCHEMA.fields]

# A topic message: broker id, broker publish time and the payload bytes.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("data", T.BinaryType()),
])

STATUS_JSON_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

CONTROL_EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("data", T.StringType()),
])

ANNOTATION_SCHEMA = T.StructType([
    T.StructField("id_str", T.StringType()),
    T.StructField("annotator", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("annotated_at", T.TimestampType()),
])

LEXICON_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("polarity", T.DoubleType()),
    T.StructField("subjectivity", T.DoubleType()),
    T.StructField("intensity", T.DoubleType()),
])

TRACK_WORDS_SCHEMA = T.StructType([
    T.StructField("keyword", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
    T.StructField("lang", T.StringType()),
])

TABLE_SCHEMAS = {
    "statuses": STATUS_SCHEMA,
    "status_json": STATUS_JSON_SCHEMA,
    "topic_messages": ENVELOPE_SCHEMA,
    "control_events": CONTROL_EVENT_SCHEMA,
    "annotations": ANNOTATION_SCHEMA,
    "lexicon": LEXICON_SCHEMA,
    "track_words": TRACK_WORDS_SCHEMA,
}
