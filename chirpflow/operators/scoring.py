"""Sentiment scores with a lexicon of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.functions.payload import STATUS_OK
from chirpflow.functions.sentiment import normalise_lexicon, sentiment_scores
from chirpflow.functions.text import NON_ASCII, score_tokens
from chirpflow.operators import topic


def score_by_join(df: DataFrame, lexicon: DataFrame, cleaned_col: str = "cleaned_tweet") -> DataFrame:
    """``df`` with ``polarity`` and ``subjectivity`` of a cleaned text, by the rules of
    ``functions.sentiment``.

    Each distinct text is scored once: its words are joined with the lexicon, and those found go
    back to the text as a small map.  Texts travel as digests, and a word or text that is in very
    many rows only makes one side of a join large, which adaptive execution splits.
    """
    keyed = df.withColumn("_text", F.sha2(F.col(cleaned_col).cast("binary"), 256))
    texts = keyed.where(F.col("_text").isNotNull()).groupBy("_text").agg(
        F.any_value(cleaned_col).alias("cleaned"))
    words = texts.select("_text", F.explode(F.array_distinct(score_tokens("cleaned"))).alias("token"))
    entry = F.struct("kind", "polarity", "subjectivity", "intensity")
    found = words.join(normalise_lexicon(lexicon), "token").groupBy("_text").agg(
        F.map_from_entries(F.collect_list(F.struct("token", entry.alias("entry")))).alias("entries"))
    scores = texts.join(found, "_text", "left").select("_text", sentiment_scores(
        F.col("cleaned"), lambda t: F.try_element_at(F.col("entries"), t)).alias("_scores"))
    return keyed.join(scores, "_text", "left").withColumns(
        {c: F.col(f"_scores.{c}") for c in ("polarity", "subjectivity")}).drop("_text", "_scores")


def rescore_records(messages: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Old and new scores of the records that a topic's messages hold; others are left out."""
    parsed = topic.parse_payload(messages).where(F.col("status") == STATUS_OK).select(
        "message_id", "publish_time", "id_tweet", F.col("polarity").alias("old_polarity"),
        F.col("subjectivity").alias("old_subjectivity"),
        F.regexp_replace("cleaned_tweet", F.lit(NON_ASCII), F.lit("")).alias("cleaned"))
    return score_by_join(parsed, lexicon, "cleaned").drop("cleaned")
