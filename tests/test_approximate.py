"""Approximate jobs stay inside their error bounds; checked against exact pandas answers."""

import math
import os

import numpy as np
import pandas as pd

from chirpflow.plans import reports

STATUS_ORDER = ["collected_at", "retweet_count", "favorite_count"]


def _statuses(data_dir):
    s = pd.read_parquet(os.path.join(data_dir, "statuses.parquet"))
    s["user_id"] = s.user.map(lambda u: u["id_str"])
    s["followers"] = s.user.map(lambda u: u["followers_count"])
    s["day"] = s.created_at.dt.date
    return s


def _deduped(s):
    return s.sort_values(STATUS_ORDER).drop_duplicates("id_str", keep="last")


def _within_rank(values, got, q, tol):
    v = np.sort(np.asarray(values))
    n = len(v)
    target = math.ceil(q * n)
    lo, hi = np.searchsorted(v, got, "left") + 1, np.searchsorted(v, got, "right")
    return got in set(v.tolist()) and lo - tol * n <= target <= hi + tol * n


def test_distinct_authors_within_five_percent(spark, medium_dir):
    exact = _statuses(medium_dir).groupby("day").user_id.nunique()
    for r in reports.approx_distinct_authors_by_day(spark, medium_dir).collect():
        assert abs(r.authors - exact[r.day]) <= 0.05 * exact[r.day]


def test_follower_quantiles_within_one_percent_rank(spark, medium_dir):
    d = _deduped(_statuses(medium_dir)).dropna(subset=["followers"])
    groups = {day: g.followers.to_numpy() for day, g in d.groupby("day")}
    rows = reports.approx_followers_quantiles(spark, medium_dir).collect()
    assert len(rows) == len(groups)
    for r in rows:
        vals = groups[r.day]
        assert r.statuses == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _within_rank(vals, got, q, 0.01), (r.day, q, got)


def test_top_words_bounds(spark, medium_dir):
    words = reports._tokens(reports.deduped(spark, medium_dir), 3).selectExpr(
        "explode(tokens) AS w").groupBy("w").count().toPandas()
    total = words["count"].sum()
    exact = dict(zip(words.w, words["count"]))
    got = {r.word: r.occurrences for r in reports.approx_top_words(spark, medium_dir).collect()}
    assert {w for w, c in exact.items() if c > 0.01 * total} <= set(got)
    assert all(exact[w] >= 0.005 * total for w in got)
    assert all(abs(got[w] - exact[w]) <= 0.001 * total for w in got)


def test_sample_rate_per_language(spark, medium_dir):
    s = _statuses(medium_dir)
    n_by_lang = s.lang.fillna("<null>").value_counts()
    one = reports.sample_statuses_by_language(spark, medium_dir, fraction=0.1, seed=3)
    got = one.toPandas().lang.fillna("<null>").value_counts()
    for lang, n in n_by_lang.items():
        k = got.get(lang, 0)
        assert abs(k - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9) + 1
    again = reports.sample_statuses_by_language(spark, medium_dir, fraction=0.1, seed=3)
    assert sorted(one.select("id_str").collect()) == sorted(again.select("id_str").collect())
