from helpers import lexicon_df
from pyspark.sql import functions as F

from chirpflow.functions.sentiment import Lexicon
from chirpflow.operators import records, scoring
from chirpflow.plans.common import table
from chirpflow.plans.enrich import clean_status_text


def test_join_and_literal_map_agree_on_every_status(spark, odd_dir):
    cleaned = clean_status_text(spark, odd_dir)
    words = table(spark, odd_dir, "lexicon")
    by_map = records.add_scores(cleaned, Lexicon.from_table(words))
    by_join = records.add_scores(cleaned, words).select(by_map.columns)
    assert by_join.count() == by_map.count()
    assert by_map.exceptAll(by_join).isEmpty()


def test_lexicon_beyond_the_inline_limit(spark):
    # Made up for the test: 60,000 terms beside the small lexicon, and texts that repeat.
    letters = [F.char(97 + F.floor(F.col("id") / 26**k) % 26) for k in range(4)]
    many = spark.range(60_000).select(
        F.concat(F.lit("q"), *letters).alias("word"), F.lit("term"), F.lit(0.25), F.lit(0.25), F.lit(1.0))
    lexicon = lexicon_df(spark).union(many)
    texts = spark.createDataFrame(
        [("not very good qaaaa",), ("not very good qaaaa",), ("",), (None,), ("QBAAA bad",)], "t string")
    got = [tuple(r) for r in scoring.score_by_join(texts, lexicon, "t").collect()]
    assert sorted(got, key=repr) == sorted([
        ("not very good qaaaa", (-0.375 + 0.25) / 2, 0.5), ("not very good qaaaa", (-0.375 + 0.25) / 2, 0.5),
        ("", 0.0, 0.0), (None, None, None), ("QBAAA bad", -0.125, 0.375)], key=repr)
