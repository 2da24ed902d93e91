"""One row per status id: which version stays, and what the plan carries for it."""

from chirpflow.operators.dedupe import dedupe_statuses
from helpers import status, statuses_df


def test_latest_version_stays(spark):
    later = "2026-04-01 11:00:00"
    rows = [
        status("1", "new", collected_at=later, screen_name="new_name"),
        status("1", "old", retweet_count=9, screen_name="old_name"),
        status("2", "few", retweet_count=1, screen_name="few"),
        status("2", None, retweet_count=2, screen_name="many"),
        status("3", None, lang="pt", screen_name="a"), status("3", "a", lang=None, screen_name="b"),
        status("4", "same"), status("4", "same"),
        status(None, "", user_id=None), status(None, "x", user_id=None),
    ]
    df = statuses_df(spark, rows).repartition(3)
    got = dedupe_statuses(df, ["text", "lang"], ["id_str", "screen_name"])
    assert got.columns == ["id_str", "text", "lang", "user"]
    assert {(r.id_str, r.text, r.lang, *r.user) for r in got.collect()} == {
        ("1", "new", "es", "10", "new_name"), ("2", None, "es", "10", "many"),
        ("3", "a", None, "10", "b"), ("4", "same", "es", "10", "ana"),
        (None, "x", "es", None, "ana")}
    assert dedupe_statuses(df).columns == df.columns
    assert dedupe_statuses(df.limit(0), ["text"]).count() == 0


def test_texts_are_carried_only_in_the_version_order(spark):
    df = statuses_df(spark, [status()])
    plan = lambda *a: dedupe_statuses(df, *a)._jdf.queryExecution().optimizedPlan().toString()
    assert "max_by(" not in plan(["text", "lang"])
    assert "max_by(struct(user," in plan(["text"], ["id_str"])
