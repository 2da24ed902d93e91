"""Polarity reports over statuses whose texts are missing, empty or without words."""

import pytest

from chirpflow.plans import reports
from helpers import lexicon_df, status, statuses_df


@pytest.fixture
def folder(spark, tmp_path):
    texts = ["good", "great", "terrible", "table", "😀", "", None]
    rows = [status(str(i), t, user_id="a") for i, t in enumerate(texts)]
    rows += [status("7", "good", user_id=None), status("8", "bad", user_id="b")]
    # The latest version counts, and it has no text.
    rows += [status("8", None, user_id="b", collected_at="2026-04-03 10:00:00")]
    statuses_df(spark, rows).write.parquet(f"{tmp_path}/statuses.parquet")
    lexicon_df(spark).write.parquet(f"{tmp_path}/lexicon.parquet")
    return str(tmp_path)


def test_statuses_without_text_are_left_out(spark, folder):
    bins = {r.bin: r.statuses for r in reports.polarity_histogram(spark, folder).collect()}
    assert bins == {0: 1, 1: 0, 2: 0, 3: 0, 4: 2, 5: 0, 6: 2, 7: 1}
    users = reports.user_sentiment_profile(spark, folder, min_statuses=1).collect()
    assert {tuple(r) for r in users} == {("a", 5, 0.05, 0.45), (None, 1, 0.5, 0.5)}


@pytest.mark.parametrize("job", [reports.polarity_histogram, reports.user_sentiment_profile])
def test_texts_are_cleaned_and_scored_once(spark, folder, job):
    plan = job(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("://") == 1
