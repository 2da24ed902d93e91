"""Small builders for hand-written test rows."""

from __future__ import annotations

import datetime as dt

from chirpflow.schemas import LEXICON_SCHEMA, STATUS_SCHEMA

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def status(id_str="1", text="", lang="es", created_at="2026-04-01 10:00:00",
           collected_at=None, retweeted=None, user_id="10", screen_name="ana",
           location=None, description=None, followers=1, coords=None,
           retweet_count=0, favorite_count=0, source=None):
    user = (user_id, screen_name, location, description, followers, ts("2020-01-01 00:00:00"))
    point = None if coords is None else ("Point", coords)
    return (id_str, ts(created_at), ts(collected_at or created_at), text, lang, source,
            retweeted, user, point, retweet_count, favorite_count)


def statuses_df(spark, rows):
    return spark.createDataFrame(rows, STATUS_SCHEMA)


# A small invented lexicon with values that are exact in binary.
TEST_LEXICON = [
    ("good", "term", 0.5, 0.5, 1.0),
    ("great", "term", 0.75, 0.75, 1.0),
    ("bad", "term", -0.5, 0.5, 1.0),
    ("terrible", "term", -1.0, 1.0, 1.0),
    ("very", "modifier", 0.0, 0.0, 1.5),
    ("not", "negator", 0.0, 0.0, 1.0),
]


def lexicon_df(spark, rows=TEST_LEXICON):
    return spark.createDataFrame(rows, LEXICON_SCHEMA)
