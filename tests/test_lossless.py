"""Nothing is lost or cut: late messages, failed runs, odd lines and empty batches."""

import datetime as dt

import pytest
from helpers import lexicon_df, status, statuses_df
from pyspark.sql import functions as F

from chirpflow.functions.json_checks import parse_variant
from chirpflow.operators import topic
from chirpflow.plans import reports
from chirpflow.plans.topic import quarantine_bad_payloads
from chirpflow.schemas import ENVELOPE_SCHEMA
from chirpflow.session import new_run_dir
from chirpflow.streaming import aggregates, topic_jobs, upsert


def envelopes(spark, rows):
    at = dt.datetime(2026, 4, 1, 10, tzinfo=dt.timezone.utc)
    return spark.createDataFrame(
        [(str(i), at + dt.timedelta(minutes=m), body.encode()) for i, m, body in rows],
        ENVELOPE_SCHEMA)


def test_only_a_single_json_value_parses(spark):
    # Made-up lines: two good ones, then text or values after the object.
    lines = ['{"a": 1}', ' {"a": [1, 2]} ', '{"a": 1} junk', '{"a": 1}{"b": 2}', '{"a": 1},{"b": 2}',
             '{"a": 1}]', '{"a"', "", None]
    got = spark.createDataFrame([(k, x) for k, x in enumerate(lines)], "k int, line string")
    good = got.where(parse_variant(F.col("line")).isNotNull()).select("k").collect()
    assert sorted(r["k"] for r in good) == [0, 1]


def test_stream_batches_hold_late_messages(spark, odd_dir):
    batches = aggregates.stream_window_shard_batches(spark, odd_dir)
    rows = spark.read.parquet(f"{odd_dir}/topic_messages.parquet")
    assert batches.agg(F.sum(F.size("batch"))).first()[0] == rows.count()
    assert batches.exceptAll(topic.window_shard_batches(rows)).count() == 0


def test_drain_returns_batches_of_a_failed_run(spark):
    run = new_run_dir(spark, "drain-test")
    folder = f"{run}/topic"
    envelopes(spark, [(1, 0, "a")]).write.parquet(folder)
    stream = topic_jobs.stream_topic_folder(spark, folder)
    # A run that delivers and acknowledges a batch, and fails before it returns.
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(topic_jobs, "path_exists", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            topic_jobs.drain(stream, f"{run}/sub")
    envelopes(spark, [(2, 1, "b")]).write.mode("append").parquet(folder)
    assert {r["body"] for r in topic_jobs.drain(stream, f"{run}/sub").collect()} == {"a", "b"}
    assert topic_jobs.drain(stream, f"{run}/sub").count() == 0


def test_archive_of_a_given_topic_with_a_transform(spark, small_dir):
    folder = f"{new_run_dir(spark, 'archive-test')}/topic"
    envelopes(spark, [(1, 0, "left\rright"), (2, 1, "drop me")]).write.parquet(folder)
    lines = topic_jobs.archive_topic_windows(
        spark, small_dir, input_topic=folder, transform=lambda s: s.where("message_id = '1'"))
    assert [r["line"].partition(",")[0] for r in lines.collect()] == ["left\rright"]


def test_upsert_ignores_batch_order_and_takes_empty_batches(spark, odd_dir):
    want = reports.upserted_records(spark, odd_dir)
    run = new_run_dir(spark, "upsert-test")
    parts = want.randomSplit([0.5, 0.5], 3)
    for k, part in enumerate([want.where("false"), parts[1], parts[0], parts[1]]):
        upsert.add_versions(part, f"{run}/records", k)
    got = upsert.read_target(spark, f"{run}/records")
    assert got.count() == want.count() and got.exceptAll(want.select(*got.columns)).count() == 0
    streamed = upsert.upsert_enriched_records(spark, odd_dir)
    assert streamed.exceptAll(want.select(*streamed.columns)).count() == 0
    assert streamed.count() == want.count()


def test_quarantine_without_bad_messages(spark, tmp_path):
    good = ('{"id_tweet": "1", "created_at": "2026-04-01 10:00:00"}')
    envelopes(spark, [(1, 0, good)]).write.parquet(f"{tmp_path}/topic_messages.parquet")
    quarantine_bad_payloads(spark, str(tmp_path)).collect()


def test_sample_does_not_depend_on_file_splits(spark, medium_dir):
    def ids(split):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        rows = reports.sample_statuses_by_language(spark, medium_dir, 0.05)
        return sorted(r["id_str"] for r in rows.select("id_str").collect())

    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        assert ids("128m") == ids("200k") != []
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_keyword_alerts_need_more_than_the_mean_of_the_day_before(spark, tmp_path):
    # Two matches an hour for a day; then seven, above three times the mean, and six.
    days = [(d, h) for d in (1, 2) for h in range(24)]
    counts = {k: 2 for k in range(24)} | {24: 7, 30: 6}
    rows = [status(id_str=f"{k}-{j}", text="about quake now",
                   created_at=f"2026-04-{days[k][0]:02d} {days[k][1]:02d}:10:00")
            for k, n in counts.items() for j in range(n)]
    statuses_df(spark, rows).write.parquet(f"{tmp_path}/statuses.parquet")
    added = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    spark.createDataFrame([("Quake ", added, None)], "keyword string, added_at timestamp, lang string") \
        .write.parquet(f"{tmp_path}/track_words.parquet")
    got = reports.hourly_keyword_alerts(spark, str(tmp_path)).collect()
    got = [(r["keyword"], r["statuses"], r["trailing_mean"]) for r in got]
    assert sorted(got, reverse=True) == [("quake", 7, 2.0), ("quake", 6, (18 * 2 + 7) / 24)]


def test_unknown_words_need_no_set_of_ids(spark):
    folder = new_run_dir(spark, "unknown-words-test")
    statuses_df(spark, [status("1", "zorp zorp blim"), status("2", "zorp")]).write.parquet(
        f"{folder}/statuses.parquet")
    lexicon_df(spark).write.parquet(f"{folder}/lexicon.parquet")
    top = reports.unknown_words_top(spark, folder)
    assert [tuple(r) for r in top.collect()] == [(1, "zorp", 3, 2), (2, "blim", 1, 1)]
    # Distinct counts would group by word and id.
    assert "distinct" not in top._jdf.queryExecution().optimizedPlan().toString().lower()
    assert top._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [word") == 1
