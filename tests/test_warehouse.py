import datetime as dt
import json
import random

import pytest

from chirpflow.schemas import ENVELOPE_SCHEMA, RECORD_FIELDS
from chirpflow.session import new_run_dir
from chirpflow.streaming import topic_jobs, warehouse

T0 = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def message(number, status, created="2026-04-01 10:00:00", minute=0, **fields):
    """An invented message whose record has the given fields."""
    record = dict.fromkeys(RECORD_FIELDS) | {"id_tweet": status, "created_at": created} | fields
    return str(number), T0 + dt.timedelta(minutes=minute), json.dumps(record).encode()


#: Status a moves to another day, b has an older message last, c ties on time, d has no time.
MESSAGES = [
    message(1, "a", minute=1), message(2, "a", "2026-04-03 09:00:00", 5, retweet_count=7),
    message(3, "b", minute=9, polarity=0.5), message(4, "b", "2026-04-02 00:00:00", 2),
    message(5, "c", minute=3, retweet_count=1), message(6, "c", minute=3, retweet_count=2),
    message(7, "d", "yesterday", 4), message(8, "e", "2026-04-02 23:59:59", 4),
    message(9, None), ("10", T0, b"{"), ("11", T0, None), ("12", T0, b"\xff"),
]
EXPECTED = {("a", dt.date(2026, 4, 3), 7), ("b", dt.date(2026, 4, 1), None),
            ("c", dt.date(2026, 4, 1), 2), ("d", None, None), ("e", dt.date(2026, 4, 2), None)}


def publish(spark, folder, messages):
    spark.createDataFrame(messages, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def rows(spark, table):
    return sorted((r.id_tweet, r.day, r.retweet_count) for r in warehouse.read_warehouse(spark, table).collect())


@pytest.mark.parametrize("seed", [0, 1])
def test_any_order_and_batches_give_the_same_table(spark, seed):
    run = new_run_dir(spark, "test-warehouse")
    shuffled = random.Random(seed).sample(MESSAGES, len(MESSAGES))
    for i in range(0, len(shuffled), 4):
        publish(spark, f"{run}/topic", shuffled[i:i + 4])
        warehouse.load_topic(topic_jobs.stream_topic_folder(spark, f"{run}/topic"), f"{run}/table",
                             f"{run}/checkpoint")
    got = rows(spark, f"{run}/table")
    assert len(got) == 5 and set(got) == EXPECTED
    rejects = {r.message_id: r.reason for r in warehouse.read_rejects(spark, f"{run}/table").collect()}
    assert rejects == {"9": "no_id", "10": "invalid_json", "11": "null", "12": "invalid_utf8"}
    # A second load from the start finds nothing newer.
    before = warehouse.snapshot(spark, f"{run}/table")
    warehouse.load_topic(topic_jobs.stream_topic_folder(spark, f"{run}/topic"), f"{run}/table",
                         f"{run}/other-checkpoint")
    assert warehouse.snapshot(spark, f"{run}/table") == before
    assert warehouse.read_rejects(spark, f"{run}/table").count() == 4


@pytest.mark.parametrize("crash", ["before", "after"])
def test_restart_between_write_and_commit(spark, monkeypatch, crash):
    run = new_run_dir(spark, "test-warehouse")
    publish(spark, f"{run}/topic", MESSAGES[:3])
    stream = topic_jobs.stream_topic_folder(spark, f"{run}/topic")
    warehouse.load_topic(stream, f"{run}/table", f"{run}/checkpoint")
    publish(spark, f"{run}/topic", MESSAGES[3:])
    merge = warehouse.merge

    def interrupted(incoming, table_dir):
        if crash == "after":
            merge(incoming, table_dir)
        raise RuntimeError("stopped")

    monkeypatch.setattr(warehouse, "merge", interrupted)
    with pytest.raises(Exception, match="stopped"):
        warehouse.load_topic(stream, f"{run}/table", f"{run}/checkpoint")
    monkeypatch.setattr(warehouse, "merge", merge)
    warehouse.load_topic(stream, f"{run}/table", f"{run}/checkpoint")
    got = rows(spark, f"{run}/table")
    assert len(got) == 5 and set(got) == EXPECTED


def test_only_changed_days_are_rewritten(spark):
    table = f"{new_run_dir(spark, 'test-warehouse')}/table"

    def merge(messages):
        parsed = warehouse.with_parsed_body(spark.createDataFrame(messages, ENVELOPE_SCHEMA))
        return warehouse.merge(warehouse.typed_records(parsed.select(
            "message_id", "publish_time", "_p.*").where("id_tweet is not null")), table)

    assert merge(MESSAGES[:9])
    first = set(warehouse.snapshot(spark, table)[1])
    assert merge([message(20, "e", "2026-04-03 01:00:00", 60)]) and not merge(MESSAGES[:9])
    second = set(warehouse.snapshot(spark, table)[1])
    assert {f.split("/")[1] for f in second - first} == {"day=2026-04-03"}
    assert {f.split("/")[1] for f in first - second} == {"day=2026-04-02", "day=2026-04-03"}


def test_equals_latest_message_of_the_whole_topic(spark, medium_dir):
    from pyspark.sql import functions as F

    from chirpflow.plans.topic import parse_payload
    got = warehouse.load_warehouse_records(spark, medium_dir)
    last = {}
    for r in parse_payload(spark, medium_dir).where("status = 'ok' and id_tweet is not null").select(
            "id_tweet", "publish_time", "message_id", "retweet_count", "created_at").collect():
        key = (r.publish_time, r.message_id)
        if r.id_tweet not in last or last[r.id_tweet][0] < key:
            last[r.id_tweet] = key, r.retweet_count, r.created_at
    found = {r.id_tweet: (r.retweet_count, r.created) for r in got.withColumn(
        "created", F.date_format("created_at", "yyyy-MM-dd HH:mm:ss")).collect()}
    assert len(found) == got.count() and found == {k: v[1:] for k, v in last.items()}
