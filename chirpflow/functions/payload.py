"""Topic payload codecs: records <-> UTF-8 JSON bytes, and base64 control text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chirpflow.functions import json_checks as J
from chirpflow.schemas import RECORD_FIELDS, RECORD_SCHEMA

# JSON type each record field must have on the wire.
RECORD_JSON_TYPES = {
    "id_tweet": J.STRING, "created_at": J.STRING, "cleaned_tweet": J.STRING,
    "sentiment": J.NUMBER_ARRAY, "polarity": J.NUMBER, "subjectivity": J.NUMBER,
    "user_location": J.STRING, "user_description": J.STRING,
    "user_followers_count": J.INTEGER, "longitude": J.NUMBER, "latitude": J.NUMBER,
    "retweet_count": J.INTEGER, "favorite_count": J.INTEGER,
}

STATUS_OK = "ok"
STATUS_NULL = "null"
STATUS_INVALID_UTF8 = "invalid_utf8"
STATUS_INVALID_JSON = "invalid_json"


def encode_record(fields: list[str] = RECORD_FIELDS) -> Column:
    """UTF-8 JSON object of the record columns, in order, nulls written as null."""
    obj = F.to_json(F.struct(*[F.col(f) for f in fields]),
                    {"ignoreNullFields": "false"})
    return F.encode(obj, "UTF-8")


def decode_body(data: Column | str = "data", strict: bool = False) -> Column:
    """Bytes to text; null for null or invalid UTF-8 (an error when strict)."""
    data = F.col(data) if isinstance(data, str) else data
    text = data.cast("string")
    return F.validate_utf8(text) if strict else F.try_validate_utf8(text)


def parse_status(body: Column, data: Column, v: Column) -> Column:
    """'null', 'invalid_utf8', 'invalid_json' or 'ok' for a parsed body."""
    types_ok = J.all_types_ok(v, {f"$.{k}": t for k, t in RECORD_JSON_TYPES.items()})
    return (F.when(data.isNull(), F.lit(STATUS_NULL))
            .when(body.isNull(), F.lit(STATUS_INVALID_UTF8))
            .when(J.is_object(v) & types_ok, F.lit(STATUS_OK))
            .otherwise(F.lit(STATUS_INVALID_JSON)))


def parse_record(body: Column, status: Column, v: Column) -> Column:
    """struct(<13 record fields>, status, corrupt_record) from a body, its
    parse status and its VARIANT (pass columns: each is used many times)."""
    ok = status == STATUS_OK
    fields = []
    for f in RECORD_SCHEMA.fields:
        value = J.get_field(v, f"$.{f.name}", RECORD_JSON_TYPES[f.name])
        fields.append(F.when(ok, value.cast(f.dataType)).alias(f.name))
    return F.struct(*fields, status.alias("status"),
                    F.when(~ok, body).alias("corrupt_record"))


def with_parsed_body(df, data: str = "data", body: str | None = None):
    """Add ``_body`` (decoded text, unless ``body`` names a text column),
    ``_v`` (its VARIANT), ``_status`` and ``_p`` (the parsed record).

    Each step is its own column because later steps refer to it many times;
    a column is computed once where a repeated expression would be
    recomputed at every reference.  The record comes from a generator because a
    filter on it would otherwise move below these steps and parse the text again
    for each reference.
    """
    if body is None:
        df = df.withColumn("_body", decode_body(data))
        body = "_body"
    df = df.withColumn("_v", J.parse_variant(F.col(body)))
    df = df.withColumn("_status", parse_status(F.col(body), F.col(data), F.col("_v")))
    record = parse_record(F.col(body), F.col("_status"), F.col("_v"))
    return df.select("*", F.explode(F.array(record)).alias("_p"))


# Characters a lenient base64 reader keeps; everything else is dropped first.
BASE64_NOISE = "[^A-Za-z0-9+/=]"
# Standard padded base64: whole quads, '=' only as final padding.
BASE64_STRICT = "^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"


def decode_base64_text(c: Column | str) -> Column:
    """Lenient base64 to UTF-8 text; null when malformed or not UTF-8."""
    c = F.col(c) if isinstance(c, str) else c
    kept = F.regexp_replace(c, F.lit(BASE64_NOISE), F.lit(""))
    raw = F.when(kept.rlike(BASE64_STRICT), F.unbase64(kept))
    return F.try_validate_utf8(raw.cast("string"))
