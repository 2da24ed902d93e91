from pyspark.sql import functions as F

from chirpflow.operators import filters, records

from helpers import status, statuses_df


def _ids(df):
    return sorted(r.id_str for r in df.select("id_str").collect())


def test_keyword_whole_word_match(spark):
    kept = ["COLOMBIA hoy", "vamos #Colombia", "@colombia hola", "¡Colombia!", "Colombia,"]
    dropped = ["colombiano", "colombia_hoy", "ñcolombia", "Colombia2026", None]
    rows = [status(id_str=str(i), text=t) for i, t in enumerate(kept + dropped)]
    got = _ids(filters.filter_track(statuses_df(spark, rows)))
    assert got == sorted(str(i) for i in range(len(kept)))


def test_keyword_list_rules(spark):
    rows = [status(id_str="1", text="café de origen"), status(id_str="2", text="café  de origen"),
            status(id_str="3", text="CAFÉ DE ORIGEN!"), status(id_str="4", text=None)]
    df = statuses_df(spark, rows)
    assert _ids(filters.filter_track(df, ["Café de origen", "café de origen"])) == ["1", "3"]
    assert _ids(filters.filter_track(df, [])) == ["1", "2", "3", "4"]
    assert filters.keyword_pattern(["a.b"]) is not None
    assert _ids(filters.filter_track(statuses_df(spark, [status(text="axb")]), ["a.b"])) == []


def test_filter_language(spark):
    rows = [status(id_str="1", lang="es"), status(id_str="2", lang="ES"),
            status(id_str="3", lang=None), status(id_str="4", lang="es")]
    df = statuses_df(spark, rows)
    assert _ids(filters.filter_language(df)) == ["1", "4"]
    assert _ids(filters.filter_language(df, [])) == []


def test_drop_retweets(spark):
    rows = [status(id_str="1", retweeted=True), status(id_str="2", retweeted=False),
            status(id_str="3", retweeted=None, text="RT @a: x")]
    assert _ids(filters.drop_retweets(statuses_df(spark, rows))) == ["2", "3"]


def test_extract_geo_and_box(spark):
    rows = [status(id_str="1", coords=[-74.0, 4.5]), status(id_str="2", coords=None),
            status(id_str="3", coords=[-74.0]), status(id_str="4", coords=[]),
            status(id_str="5", coords=[0.0, 0.0]), status(id_str="6", coords=[-79.1, 12.5])]
    df = statuses_df(spark, rows)
    got = {r.id_str: (r.longitude, r.latitude) for r in records.extract_geo(df).collect()}
    assert got == {"1": (-74.0, 4.5), "2": (None, None), "3": (-74.0, None),
                   "4": (None, None), "5": (0.0, 0.0), "6": (-79.1, 12.5)}
    assert _ids(filters.geo_bbox_filter(df)) == ["1", "6"]


def test_format_created_at_truncates(spark):
    df = statuses_df(spark, [status(created_at="2026-04-01 10:00:59.999999")])
    assert df.select(records.format_created_at("created_at")).first()[0] == "2026-04-01 10:00:59"


def test_enrich_keeps_repeats_and_cleans(spark):
    from chirpflow.functions.sentiment import Lexicon
    from helpers import lexicon_df
    lex = Lexicon.from_table(lexicon_df(spark))
    row = status(id_str="7", text="@ana Colombia very good 😀", location="Bogotá",
                 description="", coords=[-74.0, 4.5], retweet_count=3, favorite_count=4)
    df = statuses_df(spark, [row, row, status(id_str="8", text="Colombia", lang="en")])
    recs = records.enrich(df, lex).collect()
    assert len(recs) == 2
    r = recs[0]
    assert (r.id_tweet, r.created_at, r.cleaned_tweet) == ("7", "2026-04-01 10:00:00", "Colombia very good")
    assert (r.polarity, r.subjectivity, r.sentiment) == (0.75, 0.75, [0.75, 0.75])
    assert (r.user_location, r.user_description) == ("Bogot", None)
    assert (r.longitude, r.latitude, r.retweet_count, r.favorite_count) == (-74.0, 4.5, 3, 4)
