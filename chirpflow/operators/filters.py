"""Row filters: language, tracked keywords, retweet flag, geographic box."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpflow.functions.text import NOT_WORD_CHAR

DEFAULT_LANGUAGES = ("es",)
DEFAULT_KEYWORDS = ("Colombia", "colombia")


def fold_keywords(keywords: Iterable[str]) -> list[str]:
    """Case-fold and deduplicate keywords, keeping first-seen order; drop empties."""
    seen: dict[str, None] = {}
    for k in keywords:
        if k is None:
            continue
        folded = k.casefold()
        if folded:
            seen.setdefault(folded, None)
    return list(seen)


def _quote(text: str) -> str:
    """Java regex literal quoting."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def keyword_pattern(keywords: Iterable[str]) -> str | None:
    """Case-insensitive whole-word alternation, or None for no keywords.

    A keyword matches where the character before and the character after it
    (if any) are not a Unicode letter, digit or underscore.
    """
    folded = fold_keywords(keywords)
    if not folded:
        return None
    alternatives = "|".join(_quote(k) for k in folded)
    return f"(?iu)(?:^|{NOT_WORD_CHAR})(?:{alternatives})(?:$|{NOT_WORD_CHAR})"


def mentions_keyword(text: Column, keyword: str) -> Column:
    """True where ``text`` mentions one keyword under the whole-word rule."""
    return text.rlike(keyword_pattern([keyword]))


def filter_language(df: DataFrame, languages: Iterable[str] = DEFAULT_LANGUAGES) -> DataFrame:
    """Keep rows whose lang equals a listed code exactly; null lang is dropped."""
    langs = list(languages)
    if not langs:
        return df.where(F.lit(False))
    return df.where(F.col("lang").isin(langs))


def filter_track(df: DataFrame, keywords: Iterable[str] = DEFAULT_KEYWORDS,
                 text_col: str = "text") -> DataFrame:
    """Keep rows whose raw text mentions any keyword; no keywords keeps every row."""
    pattern = keyword_pattern(keywords)
    if pattern is None:
        return df
    return df.where(F.col(text_col).rlike(pattern))


def drop_retweets(df: DataFrame) -> DataFrame:
    """Drop rows flagged retweeted; false and null flags are kept."""
    return df.where(~F.coalesce(F.col("retweeted"), F.lit(False)))


def point_longitude(coords: str = "coordinates") -> Column:
    return F.get(F.col(f"{coords}.coordinates"), 0)


def point_latitude(coords: str = "coordinates") -> Column:
    return F.get(F.col(f"{coords}.coordinates"), 1)


def geo_bbox_filter(df: DataFrame, lon_min: float = -79.1, lon_max: float = -66.8,
                    lat_min: float = -4.3, lat_max: float = 12.5) -> DataFrame:
    """Geotagged rows inside an inclusive longitude/latitude box."""
    lon, lat = point_longitude(), point_latitude()
    return (df.select("id_str", "created_at", lon.alias("longitude"), lat.alias("latitude"))
            .where(F.col("longitude").between(lon_min, lon_max)
                   & F.col("latitude").between(lat_min, lat_max)))
