"""Deduplication of re-collected statuses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpflow.schemas import STATUS_COLUMNS


def id_number(c: Column | str = "id_str") -> Column:
    """A status id as a number, for numeric ordering of decimal id strings."""
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast("decimal(38,0)")


#: Order of versions of one status: later collection, then higher counts.
#: Versions equal on all three are the same status; the greatest text,
#: lang and source (null lowest) break what is left, so reruns agree.
VERSION_COLUMNS = ["collected_at", "retweet_count", "favorite_count", "text", "lang", "source"]


def dedupe_statuses(df: DataFrame, columns: list[str] | None = None,
                    user_fields: list[str] | None = None) -> DataFrame:
    """One row per id_str: the most recently collected version.

    ``columns`` limits the returned columns (all by default) and
    ``user_fields`` narrows the user struct to those fields, so the scan and
    the shuffle carry only what the caller reads.  The columns that order the
    versions are read from the greatest of them; only the others are carried
    beside that order.  Both are partial aggregates: copies collapse map-side
    before the shuffle.
    """
    wanted = [c for c in (columns or STATUS_COLUMNS) if c != "id_str"]
    if user_fields is not None and "user" not in wanted:
        wanted.append("user")
    src = df
    if user_fields is not None:
        src = src.withColumn("user", F.struct(*[F.col(f"user.{f}").alias(f) for f in user_fields]))
    version = F.struct(*VERSION_COLUMNS)
    kept = {"_version": F.max(version)}
    if others := [c for c in wanted if c not in VERSION_COLUMNS]:
        kept["_others"] = F.max_by(F.struct(*others), version)
    latest = src.groupBy("id_str").agg(*[c.alias(name) for name, c in kept.items()])
    return latest.select("id_str", *[
        F.col(f"{'_version' if c in VERSION_COLUMNS else '_others'}.{c}").alias(c) for c in wanted])
