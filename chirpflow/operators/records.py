"""Flatten statuses into enriched records.

The enriched record has 13 fields in wire order (see ``RECORD_FIELDS``):
id, creation time as text, cleaned text, the sentiment pair and its two parts,
ASCII-stripped author location and description, follower count, the point's
longitude and latitude, and the two engagement counts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpflow.functions.sentiment import Lexicon
from chirpflow.functions.text import clean_text, strip_non_ascii
from chirpflow.operators.scoring import score_by_join
from chirpflow.operators.filters import (
    DEFAULT_KEYWORDS, DEFAULT_LANGUAGES, filter_language, filter_track,
    point_latitude, point_longitude)

TIME_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def format_created_at(c: Column | str = "created_at") -> Column:
    """'yyyy-MM-dd HH:mm:ss' in the session zone (UTC); fractions are dropped."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(c, TIME_TEXT_FORMAT)


def flatten_status(df: DataFrame) -> DataFrame:
    """Id, author and engagement fields as stored, un-nested."""
    return df.select(
        F.col("id_str").alias("id_tweet"),
        F.col("user.location").alias("user_location"),
        F.col("user.description").alias("user_description"),
        F.col("user.followers_count").alias("user_followers_count"),
        F.col("user.created_at").alias("user_created_at"),
        "retweet_count", "favorite_count")


def extract_geo(df: DataFrame) -> DataFrame:
    """Longitude (element 0) and latitude (element 1); missing parts are null."""
    return df.select("id_str", point_longitude().alias("longitude"),
                     point_latitude().alias("latitude"))


def add_scores(df: DataFrame, lexicon: Lexicon | DataFrame,
               cleaned_col: str = "cleaned_tweet") -> DataFrame:
    """Add polarity and subjectivity of an already cleaned text column.

    A lexicon given as a table may have any size, but is joined, which streams can't do.
    """
    if isinstance(lexicon, DataFrame):
        return score_by_join(df, lexicon, cleaned_col)
    scored = df.withColumn("_scores", lexicon.scores(F.col(cleaned_col)))
    return (scored.withColumn("polarity", F.col("_scores.polarity"))
            .withColumn("subjectivity", F.col("_scores.subjectivity")).drop("_scores"))


def to_records(df: DataFrame, lexicon: Lexicon, keep: Iterable[str] = ()) -> DataFrame:
    """Statuses to enriched records, plus any ``keep`` columns after them.

    Only the nested fields a record needs are selected, so the Parquet scan
    reads user.location, user.description, user.followers_count and the point
    array, not the whole user and coordinates structs.
    """
    staged = df.select(
        F.col("id_str").alias("id_tweet"),
        format_created_at("created_at").alias("created_at"),
        clean_text(strip_non_ascii(F.col("text"))).alias("cleaned_tweet"),
        strip_non_ascii(F.col("user.location")).alias("user_location"),
        strip_non_ascii(F.col("user.description")).alias("user_description"),
        F.col("user.followers_count").alias("user_followers_count"),
        point_longitude().alias("longitude"),
        point_latitude().alias("latitude"),
        "retweet_count", "favorite_count",
        *[F.col(c).alias(f"_keep_{c}") for c in keep])
    scored = add_scores(staged, lexicon)
    return scored.select(
        "id_tweet", "created_at", "cleaned_tweet",
        F.when(F.col("polarity").isNotNull(),
               F.array(F.col("polarity"), F.col("subjectivity"))).alias("sentiment"),
        "polarity", "subjectivity", "user_location", "user_description",
        "user_followers_count", "longitude", "latitude", "retweet_count", "favorite_count",
        *[F.col(f"_keep_{c}").alias(c) for c in keep])


def enrich(df: DataFrame, lexicon: Lexicon, languages: Iterable[str] = DEFAULT_LANGUAGES,
           keywords: Iterable[str] = DEFAULT_KEYWORDS, keep: Iterable[str] = ()) -> DataFrame:
    """Tracked statuses in the listed languages as enriched records.

    One record per kept input row: no deduplication, the retweet flag is
    ignored.  Works unchanged on streaming DataFrames (no shuffle, no state).
    """
    kept = filter_track(filter_language(df, languages), keywords)
    return to_records(kept, lexicon, keep)

