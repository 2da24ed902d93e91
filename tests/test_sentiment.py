import pytest
from pyspark.sql import functions as F

from chirpflow.functions.sentiment import Lexicon, normalise_lexicon

from helpers import lexicon_df

CASES = [
    ("good", 0.5, 0.5),
    ("GOOD!", 0.5, 0.5),
    ("very good", 0.75, 0.75),
    ("not good", -0.25, 0.5),
    ("not very bad", 0.375, 0.75),
    ("very terrible", -1.0, 1.0),
    ("great but terrible", -0.125, 0.875),
    ("muy bueno", 0.0, 0.0),
    ("", 0.0, 0.0),
    (None, None, None),
    ("very very good", 0.75, 0.75),
    ("not not good", -0.25, 0.5),
    ("good not", 0.5, 0.5),
]


def test_scores(spark):
    lex = Lexicon.from_table(lexicon_df(spark))
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, t string")
    got = df.select("i", lex.scores(F.col("t")).alias("s")).orderBy("i").collect()
    for row, case in zip(got, CASES):
        assert (row.s.polarity, row.s.subjectivity) == (case[1], case[2]), case[0]


def test_lexicon_accent_collision(spark):
    rows = [("no", "negator", 0.0, 0.0, 1.0), ("não", "negator", 0.0, 0.0, 1.0),
            ("súper", "modifier", 0.0, 0.0, 2.0), ("super", "term", 0.125, 0.375, 1.0),
            ("éxito", "term", 0.625, 0.625, 1.0)]
    got = {r.token: r.kind for r in normalise_lexicon(lexicon_df(spark, rows)).collect()}
    assert got == {"no": "negator", "sper": "modifier", "super": "term", "xito": "term"}


def test_lexicon_limit(spark):
    with pytest.raises(ValueError):
        Lexicon.from_table(lexicon_df(spark), limit=3)
