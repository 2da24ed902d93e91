"""Ranking without a single-partition window.

A rank over a whole table is computed in two levels: rows are ranked inside
coarse buckets (for example a day), and each bucket's offset is the number of
rows in all earlier buckets.  The offsets table has one row per bucket, so it
is tiny and is broadcast; no task ever holds the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_row_number(df: DataFrame, bucket: Column, order: Sequence[Column],
                      name: str = "rank") -> DataFrame:
    """1-based position in the total order (bucket, *order).

    ``bucket`` must be monotone with the order (e.g. the day of the first
    ordering timestamp).
    """
    tagged = df.withColumn("_bucket", bucket)
    local = tagged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order)))
    counts = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(
            Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    ranked = local.join(F.broadcast(offsets.select("_bucket", "_offset")), "_bucket")
    return ranked.withColumn(name, (F.col("_offset") + F.col("_local")).cast("int")) \
        .drop("_bucket", "_local", "_offset")


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of the total order, numbered 1..k.

    Spark plans ``orderBy().limit()`` as a per-partition top-k followed by a
    merge of at most k rows per partition, so only k rows ever meet.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    name: str = "rank") -> DataFrame:
    """Rows ranked 1..k inside each group (Spark pushes the limit below the shuffle)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).where(F.col(name) <= k)
