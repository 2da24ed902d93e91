"""The enrichment job and the per-row operators it is built from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.functions.text import clean_text, strip_non_ascii
from chirpflow.operators import filters, records
from chirpflow.plans.common import lexicon, statuses


def enrich_statuses(spark: SparkSession, data_dir: str,
                    languages: Sequence[str] = filters.DEFAULT_LANGUAGES,
                    keywords: Sequence[str] = filters.DEFAULT_KEYWORDS) -> DataFrame:
    """Tracked statuses as enriched records, one per kept row."""
    return records.enrich(statuses(spark, data_dir), lexicon(spark, data_dir),
                          languages, keywords)


def filter_language(spark: SparkSession, data_dir: str,
                    languages: Sequence[str] = filters.DEFAULT_LANGUAGES) -> DataFrame:
    return filters.filter_language(statuses(spark, data_dir), languages)


def filter_track(spark: SparkSession, data_dir: str,
                 keywords: Sequence[str] = filters.DEFAULT_KEYWORDS) -> DataFrame:
    return filters.filter_track(statuses(spark, data_dir), keywords)


def drop_retweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.drop_retweets(statuses(spark, data_dir))


def flatten_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.flatten_status(statuses(spark, data_dir))


def extract_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.extract_geo(statuses(spark, data_dir))


def geo_bbox_filter(spark: SparkSession, data_dir: str, lon_min: float = -79.1,
                    lon_max: float = -66.8, lat_min: float = -4.3,
                    lat_max: float = 12.5) -> DataFrame:
    return filters.geo_bbox_filter(statuses(spark, data_dir), lon_min, lon_max,
                                   lat_min, lat_max)


def strip_non_ascii_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """ASCII-stripped text, author location and author description."""
    return statuses(spark, data_dir).select(
        "id_str", strip_non_ascii("text").alias("text"),
        strip_non_ascii("user.location").alias("user_location"),
        strip_non_ascii("user.description").alias("user_description"))


def clean_status_text(spark: SparkSession, data_dir: str,
                      strip_punctuation: bool = False) -> DataFrame:
    """Cleaned text of every status: ASCII strip, then mention/link removal."""
    return statuses(spark, data_dir).select(
        "id_str", clean_text(strip_non_ascii("text"), strip_punctuation).alias("cleaned_tweet"))


def clean_status_text_without_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_status_text(spark, data_dir, strip_punctuation=True)


def format_created_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return statuses(spark, data_dir).select(
        "id_str", records.format_created_at("created_at").alias("created_at_text"))


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word run of the raw text, with its 0-based position."""
    from chirpflow.functions.text import words
    return statuses(spark, data_dir).select(
        "id_str", F.posexplode(words("text")).alias("pos", "word"))


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polarity and subjectivity of every status's cleaned text."""
    lex = lexicon(spark, data_dir)
    cleaned = statuses(spark, data_dir).select(
        "id_str", clean_text(strip_non_ascii("text")).alias("cleaned_tweet"))
    return records.add_scores(cleaned, lex).select("id_str", "polarity", "subjectivity")
