"""Typing raw status JSON lines against the declared status shape."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chirpflow.functions import json_checks as J
from chirpflow.schemas import STATUS_SCHEMA

# JSON kind of every known field of a landed status line.
STATUS_JSON_TYPES = {
    "$.id_str": J.STRING, "$.created_at": J.STRING, "$.text": J.STRING, "$.lang": J.STRING,
    "$.source": J.STRING, "$.retweeted": J.BOOLEAN, "$.user": J.OBJECT,
    "$.user.id_str": J.STRING, "$.user.screen_name": J.STRING, "$.user.location": J.STRING,
    "$.user.description": J.STRING, "$.user.followers_count": J.INTEGER,
    "$.user.created_at": J.STRING, "$.coordinates": J.OBJECT, "$.coordinates.type": J.STRING,
    "$.coordinates.coordinates": J.NUMBER_ARRAY, "$.retweet_count": J.INTEGER,
    "$.favorite_count": J.INTEGER,
}

# The platform's classic time text, e.g. 'Thu Apr 02 12:40:27 +0000 2026'.
CLASSIC_TIME = ("^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
                " \\d{2} \\d{2}:\\d{2}:\\d{2} \\+0000 \\d{4}$")
# ISO 8601 with a zone: 'Z' or an hh:mm offset, optional fraction.
ISO_TIME = "^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?(Z|[+-]\\d{2}:\\d{2})$"

MOST_SECONDS = 9_000_000_000_000

OUTCOME_OK = "ok"
OUTCOME_NOT_OBJECT = "not_object"
OUTCOME_NO_ID = "no_id"
OUTCOME_WRONG_TYPE = "wrong_type"
OUTCOME_BAD_TIME = "bad_time"


def parse_status_time(text: Column) -> Column:
    """UTC instant of an accepted time text; null for anything else."""
    classic = F.try_to_timestamp(F.substring(text, 5, 64), F.lit("MMM dd HH:mm:ss Z yyyy"))
    return (F.when(text.rlike(CLASSIC_TIME), classic)
            .when(text.rlike(ISO_TIME), text.try_cast("timestamp")))


def status_time(v: Column, path: str, epoch_times: bool = False) -> Column:
    """The instant at ``path``: an accepted text, or seconds since 1970 if ``epoch_times``."""
    time = parse_status_time(J.get_field(v, path, J.STRING))
    if not epoch_times:
        return time
    seconds = F.when(J.variant_type(v, path) == "BIGINT", J.get_field(v, path, J.INTEGER))
    # Beyond these, an instant of microseconds does not fit.
    return F.when(seconds.between(-MOST_SECONDS, MOST_SECONDS), F.timestamp_seconds(seconds)).otherwise(time)


def line_outcome(v: Column, epoch_times: bool = False) -> Column:
    """Parse outcome of a line parsed into a VARIANT (first rule that applies)."""
    id_type = J.variant_type(v, "$.id_str")
    times = dict.fromkeys(("$.created_at", "$.user.created_at"), J.STRING_OR_INTEGER)
    types = STATUS_JSON_TYPES | (times if epoch_times else {})
    return (F.when(~J.is_object(v), F.lit(OUTCOME_NOT_OBJECT))
            .when(id_type.isNull() | (id_type == "VOID"), F.lit(OUTCOME_NO_ID))
            .when(~J.all_types_ok(v, types), F.lit(OUTCOME_WRONG_TYPE))
            .when(status_time(v, "$.created_at", epoch_times).isNull(), F.lit(OUTCOME_BAD_TIME))
            .otherwise(F.lit(OUTCOME_OK)))


def is_good(outcome: Column) -> Column:
    return outcome.isin(OUTCOME_OK, OUTCOME_BAD_TIME)


def status_from_variant(v: Column, epoch_times: bool = False) -> list[Column]:
    """The status columns (collected_at excluded) read from a parsed line."""
    def s(path):
        return J.get_field(v, path, J.STRING)

    def i(path):
        return J.get_field(v, path, J.INTEGER)

    user = F.when(J.variant_type(v, "$.user").startswith("OBJECT"), F.struct(
        s("$.user.id_str").alias("id_str"), s("$.user.screen_name").alias("screen_name"),
        s("$.user.location").alias("location"), s("$.user.description").alias("description"),
        i("$.user.followers_count").alias("followers_count"),
        status_time(v, "$.user.created_at", epoch_times).alias("created_at")))
    coords = F.when(J.variant_type(v, "$.coordinates").startswith("OBJECT"), F.struct(
        s("$.coordinates.type").alias("type"),
        J.get_field(v, "$.coordinates.coordinates", J.NUMBER_ARRAY).alias("coordinates")))
    cols = {
        "id_str": s("$.id_str"), "created_at": status_time(v, "$.created_at", epoch_times),
        "text": s("$.text"), "lang": s("$.lang"), "source": s("$.source"),
        "retweeted": J.get_field(v, "$.retweeted", J.BOOLEAN), "user": user,
        "coordinates": coords, "retweet_count": i("$.retweet_count"),
        "favorite_count": i("$.favorite_count"),
    }
    return [cols[f.name].cast(f.dataType).alias(f.name)
            for f in STATUS_SCHEMA.fields if f.name != "collected_at"]
