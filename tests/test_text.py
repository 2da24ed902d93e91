import string

from pyspark.sql import functions as F

from chirpflow.functions.text import (
    SYMBOL, clean_text, hashtags, mentions, retweet_source, strip_non_ascii, with_cleaned_text, words)

# Input, default cleaning, cleaning without punctuation.  "<n>" stands for n spaces.
CLEAN_CASES = [
    ("Hola @ana mira https://t.co/x1 #Colombia!", "Hola mira #Colombia!", "Hola mira Colombia"),
    ("RT @el_tiempo: ¡Qué día en Bogotá! 😀", "RT _tiempo: Qu da en Bogot!", "RT tiempo Qu da en Bogot"),
    ("escribe a ana@example.com", "escribe a ana .com", "escribe a ana com"),
    ("it isn't good :)", "it isn't good :)", "it isn t good"),
    ("a!" + " " * 33 + "b", "a b", "a b"),
    ("a!" + " " * 32 + "b", "a! b", "a b"),
    (" a\tb\nc\u000bd\u001fe ", "a b c d e", "a b c d e"),
    ("www.x.co (http://x.co/a) fin", "www.x.co ( fin", "www x co fin"),
    ("@anahttp://x.co", "://x.co", "x co"),
    ("gol😀http://x.co ya", "ya", "ya"),
    ("a b", "ab", "ab"),
    ("http://x.co\u001ffin", "fin", "fin"),
    ("😀😀", "", ""),
    ("", None, None),
    (None, None, None),
]


def test_clean_text_cases(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CLEAN_CASES)], "i int, t string")
    got = df.select(
        "i",
        clean_text(strip_non_ascii("t")).alias("a"),
        clean_text(strip_non_ascii("t"), strip_punctuation=True).alias("b"),
    ).orderBy("i").collect()
    for row, case in zip(got, CLEAN_CASES):
        assert (row.a, row.b) == (case[1], case[2]), case[0]


def test_symbols_are_all_but_ascii_letters_digits_space_and_tab(spark):
    every = "".join(map(chr, [*range(1, 0xD800), *range(0xE000, 0x10000), 0x1F600]))
    df = spark.createDataFrame([(every,)], "t string")
    kept = df.select(F.regexp_replace("t", F.lit(SYMBOL), F.lit(""))).first()[0]
    assert kept == "\t " + string.digits + string.ascii_uppercase + string.ascii_lowercase


def test_strip_non_ascii(spark):
    df = spark.createDataFrame([("Bogotá",), ("Periodista ✍",), ("😀",), ("",), (None,)], "t string")
    got = [r[0] for r in df.select(strip_non_ascii("t")).collect()]
    assert got == ["Bogot", "Periodista ", "", None, None]


def test_words_hashtags_mentions(spark):
    df = spark.createDataFrame(
        [("¡Qué día! it's a_b 42 #Paz #paz x#no @Ana a@b.com RT",)], "t string")
    row = df.select(words("t").alias("w"), hashtags("t").alias("h"),
                    mentions("t").alias("m")).first()
    assert row.w[:5] == ["Qué", "día", "it's", "a_b", "42"]
    assert row.h == ["paz"]
    assert row.m == ["ana"]


def test_retweet_source(spark):
    df = spark.createDataFrame([("RT @El_Tiempo: hola",), (" RT @x: a",), ("RT @x sin",), (None,)],
                               "t string")
    got = [r[0] for r in df.select(retweet_source("t")).collect()]
    assert got == ["el_tiempo", None, None, None]


def test_filters_do_not_repeat_the_cleaning(spark):
    texts = spark.createDataFrame([("a @b",), ("@b",), (None,)], "text string")
    kept = with_cleaned_text(texts).where("cleaned_tweet != ''")
    assert [r.cleaned_tweet for r in kept.collect()] == ["a"]
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("://") == 1
