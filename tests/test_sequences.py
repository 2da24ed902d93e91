import datetime as dt
import random

from pyspark.sql import functions as F

from chirpflow.operators import ranking
from chirpflow.operators.sequences import bursts, profile_versions, sessions

T0 = dt.datetime(2026, 4, 1, 0, 0, tzinfo=dt.timezone.utc)


def _activity(seed=3, users=4, n=300):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        u = "hot" if i % 2 else f"u{rnd.randrange(users)}"
        # Gaps around the 30-minute edge, some exactly 30 minutes, across hour buckets.
        t = T0 + dt.timedelta(minutes=rnd.choice([0, 1, 29, 30, 31, 45, 90, 600]) * (i // 7))
        rows.append((u, str(1000 + i), t))
    return rows


def _brute_sessions(rows, gap=30):
    out = set()
    by_user = {}
    for u, i, t in rows:
        by_user.setdefault(u, []).append((t, i))
    for u, items in by_user.items():
        items.sort()
        start, last, n = items[0][0], items[0][0], 1
        for t, _ in items[1:]:
            if (t - last) > dt.timedelta(minutes=gap):
                out.add((u, start, last + dt.timedelta(minutes=gap), n))
                start, n = t, 0
            last, n = t, n + 1
        out.add((u, start, last + dt.timedelta(minutes=gap), n))
    return out


def test_sessions_match_brute_force(spark):
    rows = _activity()
    df = spark.createDataFrame(rows, "user_id string, id_str string, created_at timestamp")
    got = {(r.user_id, r.session_start.replace(tzinfo=dt.timezone.utc),
            r.session_end.replace(tzinfo=dt.timezone.utc), r.statuses)
           for r in sessions(df, 30, bucket_seconds=600).collect()}
    assert got == _brute_sessions(rows)


def test_profile_versions_nulls_equal(spark):
    t = [T0 + dt.timedelta(hours=h) for h in range(6)]
    rows = [("u", t[0], "1", t[0], "ana", None, "x"), ("u", t[1], "2", t[1], "ana", None, "x"),
            ("u", t[2], "3", t[2], "ana", "Cali", "x"), ("u", t[3], "4", t[3], "ana", None, "x"),
            ("u", t[3], "4", t[3], "ana", None, "x"), ("v", t[4], "5", t[4], "bo", "", "")]
    df = spark.createDataFrame(rows, "user_id string, created_at timestamp, id_str string, "
                                     "collected_at timestamp, screen_name string, "
                                     "location string, description string")
    got = sorted((r.user_id, r.version, r.location, r.statuses, r.valid_to is None)
                 for r in profile_versions(df, bucket_seconds=3600).collect())
    assert got == [("u", 1, None, 2, False), ("u", 2, "Cali", 1, False),
                   ("u", 3, None, 2, True), ("v", 1, "", 1, True)]


def test_bursts_match_brute_force(spark):
    rnd = random.Random(5)
    rows = [("hot" if i % 3 else "cold", str(i), T0 + dt.timedelta(seconds=rnd.randrange(0, 7200)))
            for i in range(400)]
    df = spark.createDataFrame(rows, "user_id string, id_str string, created_at timestamp")
    got = {r.user_id: (r.burst, r.first_burst_start.replace(tzinfo=dt.timezone.utc))
           for r in bursts(df, 600).collect()}
    for user in ("hot", "cold"):
        ts = sorted(t for u, _, t in rows if u == user)
        counts = [sum(1 for x in ts if t <= x < t + dt.timedelta(seconds=600)) for t in ts]
        best = max(counts)
        assert got[user] == (best, ts[counts.index(best)])


def test_global_row_number(spark):
    rows = [(i, T0 + dt.timedelta(hours=(i * 7) % 50)) for i in range(200)]
    df = spark.createDataFrame(rows, "k int, t timestamp")
    got = ranking.global_row_number(df, F.to_date("t"), [F.col("t"), F.col("k")]).collect()
    expected = {k: n + 1 for n, (k, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert {r.k: r.rank for r in got} == expected
