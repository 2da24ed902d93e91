"""Spans of time during which something was active, and what happened in them.

Runs all last equally long.  Those that start in the same run length overlap, so only the first
and last of each such bucket matter: the tables here grow with the time covered, not with the
number of runs or events, and may be ordered as a whole.  Times are microseconds since 1970.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SECOND = 1_000_000
DAY = 86_400 * SECOND


def merged_spans(starts: DataFrame, start: Column, seconds: float) -> DataFrame:
    """(span_start, span_end) of the times when at least one run is active, in order and apart.

    A run covers its start and all before its end; runs that touch are one span.
    """
    length = int(seconds * SECOND)
    buckets = starts.select(F.unix_micros(start).alias("t")).groupBy(F.expr(f"floor(t / {length})")).agg(
        F.min("t").alias("span_start"), (F.max("t") + length).alias("end"))
    # Bounded by the time covered: see above.
    order = Window.orderBy("span_start")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = buckets.withColumn("opens", F.coalesce(F.col("span_start") > before, F.lit(True)))
    numbered = opened.withColumn("span", F.count_if("opens").over(order))
    return numbered.groupBy("span").agg(F.min("span_start").alias("span_start"),
                                        F.max("end").alias("span_end")).drop("span")


def split_by(spans: DataFrame, width: int, name: str) -> DataFrame:
    """Spans cut at multiples of ``width``, whose number is column ``name``."""
    cuts = F.sequence(F.floor(F.col("span_start") / width), F.floor((F.col("span_end") - 1) / width))
    cut = spans.select("*", F.explode(cuts).alias(name))
    return cut.withColumns({
        "span_start": F.greatest("span_start", F.col(name) * width),
        "span_end": F.least("span_end", (F.col(name) + 1) * width)})


def mark_active(events: DataFrame, time: Column, spans: DataFrame, name: str, seconds: float) -> DataFrame:
    """``events`` with boolean ``name``: whether ``time`` lies in a span.

    Spans are at least ``seconds`` long, so few of their parts share a bucket of that width.
    """
    width = int(seconds * SECOND)
    parts = split_by(spans, width, "_bucket").groupBy("_bucket").agg(
        F.collect_list(F.struct("span_start", "span_end")).alias("_spans"))
    t = F.unix_micros(time)
    joined = events.withColumn("_bucket", F.floor(t / width)).join(parts, "_bucket", "left")
    inside = F.exists("_spans", lambda s: (s["span_start"] <= t) & (t < s["span_end"]))
    return joined.withColumn(name, F.coalesce(inside, F.lit(False))).drop("_bucket", "_spans")


def silent_pieces(spans: DataFrame, events: DataFrame, time: Column, least_seconds: float) -> DataFrame:
    """(gap_start, gap_end, resumed): pieces of spans of ``least_seconds`` or more without an event.

    Events cut a span into pieces; ``resumed`` tells whether an event ends the piece, and not
    the span.  Events closer than that leave no piece, so their first and last in each
    bucket of that length are enough.
    """
    least = int(least_seconds * SECOND)
    edges = events.select(F.unix_micros(time).alias("t")).groupBy(F.expr(f"floor(t / {least})")).agg(
        F.min("t").alias("first"), F.max("t").alias("last"))
    points = edges.select(F.explode(F.array_distinct(F.array("first", "last"))).alias("t"), F.lit(1).alias("kind"))
    # At equal times, a span ends (0) before an event (1), and starts (2) after it only in name:
    # the event then cuts off an empty piece.
    marks = points.unionByName(spans.select(F.col("span_start").alias("t"), F.lit(2).alias("kind"))).unionByName(
        spans.select(F.col("span_end").alias("t"), F.lit(0).alias("kind")))
    order = Window.orderBy("t", "kind")
    open_spans = F.sum(F.expr("case kind when 2 then 1 when 0 then -1 else 0 end")).over(order)
    walked = marks.withColumns({"open": open_spans, "next": F.lead("t").over(order),
                                "next_kind": F.lead("kind").over(order)})
    return walked.where((F.col("open") > 0) & (F.col("next") - F.col("t") >= least)).select(
        F.timestamp_micros("t").alias("gap_start"), F.timestamp_micros("next").alias("gap_end"),
        (F.col("next_kind") == 1).alias("resumed"))
