"""Ordered per-key scans that stay balanced when one key is hot.

A window partitioned by author alone puts every row of an author in one
task, and one automated author may write a third of all rows.  These
operators scan in two levels instead: rows are windowed inside (key, time
bucket) partitions, and the few values that cross a bucket edge (the last
row of the previous bucket, running totals of earlier buckets) come from a
small table with one row per non-empty (key, bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600
_BUCKET = "_bkt"


def with_bucket(df: DataFrame, ts: str, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    return df.withColumn(_BUCKET, F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * 1_000_000)))


def with_previous(df: DataFrame, key: str, order: Sequence[str], value: Column | str,
                  out: str) -> DataFrame:
    """Add ``out``: ``value`` on the previous row of the same key (null on its first).

    Expects the bucket column from ``with_bucket``; buckets must follow the
    order (bucket of the first ordering column).
    """
    v = F.col(value) if isinstance(value, str) else value
    w = Window.partitionBy(key, _BUCKET).orderBy(*order)
    d = (df.withColumn("_v", v).withColumn("_prev_local", F.lag("_v").over(w))
         .withColumn("_rn", F.row_number().over(w)))
    last = d.groupBy(key, _BUCKET).agg(F.max_by("_v", F.struct(*order)).alias("_last"))
    edges = last.select(key, _BUCKET, F.lag("_last").over(
        Window.partitionBy(key).orderBy(_BUCKET)).alias("_edge"))
    joined = d.join(edges, [key, _BUCKET])
    return (joined.withColumn(out, F.when(F.col("_rn") == 1, F.col("_edge"))
                              .otherwise(F.col("_prev_local")))
            .drop("_v", "_prev_local", "_rn", "_edge"))


def running_count(df: DataFrame, key: str, order: Sequence[str], flag: str, out: str) -> DataFrame:
    """Add ``out``: number of rows with ``flag`` true up to and including this row."""
    w = Window.partitionBy(key, _BUCKET).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    d = df.withColumn("_local", F.sum(F.col(flag).cast("long")).over(w))
    totals = d.groupBy(key, _BUCKET).agg(F.sum(F.col(flag).cast("long")).alias("_bt"))
    offsets = totals.select(key, _BUCKET, F.coalesce(F.sum("_bt").over(
        Window.partitionBy(key).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset"))
    return (d.join(offsets, [key, _BUCKET])
            .withColumn(out, F.col("_offset") + F.col("_local")).drop("_local", "_offset"))


def sessions(activity: DataFrame, gap_minutes: int = 30,
             bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Sessions of (user_id, id_str, created_at) rows: a new session starts when
    the gap to the previous status exceeds ``gap_minutes``.

    Returns user_id, session_start, session_end (last status + gap), statuses.
    """
    order = ["created_at", "id_str"]
    d = with_bucket(activity, "created_at", bucket_seconds)
    d = with_previous(d, "user_id", order, "created_at", "_prev_t")
    gap_us = gap_minutes * 60 * 1_000_000
    d = d.withColumn("_start", F.col("_prev_t").isNull()
                     | ((F.unix_micros("created_at") - F.unix_micros("_prev_t")) > gap_us))
    d = running_count(d, "user_id", order, "_start", "_session")
    agg = d.groupBy("user_id", "_session").agg(
        F.min("created_at").alias("session_start"), F.max("created_at").alias("_last"),
        F.count(F.lit(1)).alias("statuses"))
    return agg.select("user_id", "session_start",
                      F.timestamp_micros(F.unix_micros("_last") + F.lit(gap_us)).alias("session_end"),
                      "statuses")


def profile_versions(rows: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Maximal runs of equal (screen_name, location, description) per author.

    ``rows`` has user_id, created_at, id_str, collected_at and the three
    profile fields.  Nulls compare equal; text compares exactly.  Exact
    copies are collapsed into one weighted row first and the profile fields
    end the ordering, so every window pass sees the same total order.
    """
    fields = ["screen_name", "location", "description"]
    order = ["created_at", "id_str", "collected_at", *fields]
    weighted = rows.groupBy("user_id", *order).agg(F.count(F.lit(1)).alias("_w"))
    profile = F.struct(*fields)
    d = with_bucket(weighted, "created_at", bucket_seconds)
    d = with_previous(d, "user_id", order, profile, "_prev")
    d = d.withColumn("_change", F.col("_prev").isNull()
                     | ~F.col("_prev").eqNullSafe(profile))
    d = running_count(d, "user_id", order, "_change", "version")
    versions = d.groupBy("user_id", "version").agg(
        F.min_by(profile, F.struct(*order)).alias("_p"),
        F.min("created_at").alias("valid_from"), F.sum("_w").alias("statuses"))
    nxt = versions.select("user_id", (F.col("version") - 1).alias("version"),
                          F.col("valid_from").alias("valid_to"))
    return (versions.join(nxt, ["user_id", "version"], "left")
            .select("user_id", F.col("version").cast("int").alias("version"),
                    "_p.screen_name", "_p.location", "_p.description",
                    "valid_from", "valid_to", "statuses"))


def bursts(activity: DataFrame, span_seconds: int = 600) -> DataFrame:
    """Largest number of an author's statuses in any [t, t + span) starting at
    one of them, and the least such t.

    Rows are bucketed by span; each row is also copied into the previous
    bucket, so every [t, t + span) window lies inside one (author, bucket)
    partition.  Partitions are bounded by two spans of one author's activity.
    """
    span_us = span_seconds * 1_000_000
    d = activity.select("user_id", F.unix_micros("created_at").alias("_t"))
    bucket = F.floor(F.col("_t") / F.lit(span_us))
    # A start counts one; the end of its span reads how many starts came before it.
    start = F.struct(F.col("_t").alias("at"), F.lit(1).alias("n"))
    end = F.struct((F.col("_t") + span_us).alias("at"), F.lit(0).alias("n"))
    home = d.select("user_id", bucket.alias(_BUCKET), "_t", F.lit(True).alias("_home"),
                    F.explode(F.array(start, end)).alias("_e"))
    ahead = d.select("user_id", (bucket - 1).alias(_BUCKET), "_t", F.lit(False).alias("_home"),
                     start.alias("_e"))
    so_far = Window.partitionBy("user_id", _BUCKET).orderBy("_e.at", "_e.n").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    counted = home.unionByName(ahead).withColumn("_seen", F.sum("_e.n").over(so_far)).where("_home")
    spans = counted.groupBy("user_id", "_t").agg(
        (F.max(F.when(F.col("_e.n") == 0, F.col("_seen")))
         - F.min(F.when(F.col("_e.n") == 1, F.col("_seen"))) + 1).alias("_n"))
    return spans.groupBy("user_id").agg(
        F.max("_n").alias("burst"),
        F.timestamp_micros(F.min_by("_t", F.struct((-F.col("_n")).alias("n"), F.col("_t")))).alias(
            "first_burst_start"))
