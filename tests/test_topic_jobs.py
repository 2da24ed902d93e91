"""Jobs that publish to a topic or archive it, on invented messages."""

import datetime as dt
import json
from pathlib import Path

from helpers import lexicon_df, status, statuses_df

from chirpflow.functions.sentiment import Lexicon
from chirpflow.operators import records, topic
from chirpflow.plans.topic import parse_payload
from chirpflow.schemas import ENVELOPE_SCHEMA, RECORD_FIELDS
from chirpflow.session import new_run_dir
from chirpflow.streaming import topic_jobs

T0 = dt.datetime(2026, 4, 1, 10, 0, tzinfo=dt.timezone.utc)


def enriched(spark, ids):
    rows = [status(id_str=i, text=f"good Colombia {i}") for i in ids]
    return records.enrich(statuses_df(spark, rows), Lexicon.from_table(lexicon_df(spark)))


def published(spark, folder):
    return sorted(r.message_id for r in topic_jobs.read_topic_folder(spark, folder).collect())


def test_publish_appends_one_message_per_record(spark):
    folder = f"{new_run_dir(spark, 'test-publish')}/topic"
    recs = enriched(spark, ["1", "2", "2"])
    topic_jobs.publish(recs, folder)
    topic_jobs.publish(recs, folder)
    assert published(spark, folder) == ["1", "1", "2", "2", "2", "2"]
    parsed = topic.parse_payload(topic_jobs.read_topic_folder(spark, folder))
    assert parsed.select(*RECORD_FIELDS).exceptAll(recs.unionAll(recs)).isEmpty()


def test_backfill_publishes_only_what_is_missing(spark):
    folder = f"{new_run_dir(spark, 'test-backfill')}/topic"
    topic_jobs.publish(enriched(spark, ["1"]), folder)
    # An unreadable message does not hold its status.
    spark.createDataFrame([("3", T0, b'{"id_tweet": "3"')], ENVELOPE_SCHEMA).write.mode("append").parquet(folder)
    recs = enriched(spark, ["1", "2", "2", "3"])
    added = topic_jobs.backfill(recs, folder)
    assert sorted(r.message_id for r in added.collect()) == ["2", "2", "3"]
    assert topic_jobs.backfill(recs, folder).isEmpty()
    assert published(spark, folder) == ["1", "2", "2", "3", "3"]
    files = topic_jobs.read_topic_folder(spark, folder).where("message_id = '2'").inputFiles()
    holding = [f for f in files if not spark.read.parquet(f).where("message_id = '2'").isEmpty()]
    assert len(holding) == 1


def test_transformed_archive_has_no_personal_details(spark, odd_dir):
    got = topic_jobs.archive_transformed_topic(spark, odd_dir)
    hidden = ["user_location", "user_description", "longitude", "latitude"]
    assert got.where(" or ".join(f"{c} is not null" for c in hidden)).isEmpty()
    shown = ["publish_time", *[c for c in RECORD_FIELDS if c not in hidden]]
    good = parse_payload(spark, odd_dir).where("status = 'ok'").select(*shown)
    assert got.count() == good.count()
    assert good.exceptAll(got.select(*shown)).isEmpty()


def test_transform_may_drop_and_multiply(spark):
    run = new_run_dir(spark, "test-transform")
    spark.createDataFrame([(str(i), T0, b"x") for i in range(4)], ENVELOPE_SCHEMA).write.parquet(f"{run}/topic")

    def twice_the_odd(messages):
        odd = messages.where("message_id % 2 = 1")
        return odd.selectExpr("message_id", "publish_time", "explode(array(body, 'y')) as body")

    stream = topic_jobs.stream_topic_folder(spark, f"{run}/topic")
    topic_jobs.archive_stream(stream, f"{run}/archive", f"{run}/checkpoint", transform=twice_the_odd)
    lines = topic_jobs.split_archive_line(topic_jobs.read_archive(spark, f"{run}/archive")).collect()
    assert sorted((r.shard_id, r.body) for r in lines) == [(1, "x"), (1, "y"), (3, "x"), (3, "y")]


def test_archive_has_one_plain_file_for_each_folder_and_batch(spark):
    run = new_run_dir(spark, "test-archive-files")
    archive = Path(f"{run}/archive".removeprefix("file:"))
    # Made up for the test: an id without a shard, and a body with line feeds.
    first = [("1", b"a"), ("5", b"b\nc\n"), ("x", None)]
    checkpoint = f"{run}/checkpoint"
    for number, batch in (("0", first), ("1", [("9", b"d")])):
        spark.createDataFrame([(i, T0, data) for i, data in batch], ENVELOPE_SCHEMA).coalesce(1).write.mode(
            "append").parquet(f"{run}/topic")
        topic_jobs.archive_stream(topic_jobs.stream_topic_folder(spark, f"{run}/topic"), str(archive), checkpoint)
        # As if the run had failed before it could note the end of its batch.
        for note in Path(f"{checkpoint}/commits".removeprefix("file:")).iterdir():
            if number in note.name:
                note.unlink()
        topic_jobs.archive_stream(topic_jobs.stream_topic_folder(spark, f"{run}/topic"), str(archive), checkpoint)
    window = "window_start=202604011000/window_end=202604011001"
    assert {str(f.relative_to(archive)) for f in archive.rglob("*") if f.is_file()} == {
        f"{window}/shard_id=1/batch-0.txt", f"{window}/shard_id=1/batch-1.txt",
        f"{window}/shard_id=__HIVE_DEFAULT_PARTITION__/batch-0.txt"}
    lines = topic_jobs.split_archive_line(topic_jobs.read_archive(spark, str(archive))).collect()
    assert sorted((str(r.shard_id), r.body) for r in lines) == [
        ("1", "a"), ("1", "b c "), ("1", "d"), ("None", "")]


def test_key_value_lines_split_at_the_first_comma(spark, odd_dir):
    rows = topic_jobs.archive_topic_key_value(spark, odd_dir).collect()
    messages = spark.read.parquet(f"{odd_dir}/topic_messages.parquet").collect()

    def text(data):
        try:
            return (data or b"").decode()
        except UnicodeDecodeError:
            return ""

    expected = sorted(line for m in messages for line in f"{m.message_id},{text(m.data)}".split("\n"))
    assert sorted(r.line for r in rows) == expected
    assert all(r.line == f"{r.key},{r.value}" for r in rows if "," in r.line)
    assert json.loads(next(r.value for r in rows if r.value.startswith("{") and r.value.endswith("}")))
