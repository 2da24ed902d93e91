import datetime as dt
import os

from pyspark.sql import functions as F

from chirpflow.schemas import ENVELOPE_SCHEMA, STATUS_JSON_SCHEMA
from chirpflow.session import new_run_dir
from chirpflow.streaming import landing, text_files, topic_jobs

T0 = dt.datetime(2026, 4, 1, 10, 0, tzinfo=dt.timezone.utc)


def _append_topic(spark, folder, ids):
    rows = [(str(i), T0 + dt.timedelta(seconds=i), f"m{i},x".encode()) for i in ids]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.mode("append").parquet(folder)


def test_drain_resumes_and_acknowledges(spark):
    run = new_run_dir(spark, "test-drain")
    topic_dir, sub = f"{run}/topic", f"{run}/subs/a"
    _append_topic(spark, topic_dir, range(5))
    stream = topic_jobs.stream_topic_folder
    assert topic_jobs.drain(stream(spark, topic_dir), sub).count() == 5
    assert topic_jobs.drain(stream(spark, topic_dir), sub).count() == 0
    _append_topic(spark, topic_dir, range(5, 8))
    got = topic_jobs.drain(stream(spark, topic_dir), sub)
    assert sorted(r.message_id for r in got.collect()) == ["5", "6", "7"]
    other = topic_jobs.drain(stream(spark, topic_dir), f"{run}/subs/b")
    assert other.count() == 8


def test_archive_restart_and_read_back(spark):
    run = new_run_dir(spark, "test-archive")
    topic_dir, archive, ck = f"{run}/topic", f"{run}/archive", f"{run}/ck"
    _append_topic(spark, topic_dir, range(4))
    topic_jobs.archive_stream(topic_jobs.stream_topic_folder(spark, topic_dir), archive, ck)
    first = topic_jobs.read_archive(spark, archive).count()
    topic_jobs.archive_stream(topic_jobs.stream_topic_folder(spark, topic_dir), archive, ck)
    assert topic_jobs.read_archive(spark, archive).count() == first == 4
    back = topic_jobs.split_archive_line(topic_jobs.read_archive(spark, archive))
    got = sorted((r.body, r.publish_time.replace(tzinfo=dt.timezone.utc), r.shard_id)
                 for r in back.collect())
    assert got[1] == ("m1,x", T0 + dt.timedelta(seconds=1), 1)
    assert {r.window_start for r in back.collect()} == {"202604011000"}


# The lines below are made up for the test: landed JSON of invented statuses.
LINES = [
    '{"id_str": "1", "created_at": "Thu Apr 02 12:40:27 +0000 2026", "text": "hola",'
    ' "user": {"id_str": "9", "followers_count": 3}, "extra": {"a": 1}}',
    '{"id_str": "2", "created_at": "2026-04-02T12:40:27.5-05:00", "coordinates":'
    ' {"type": "Point", "coordinates": [-74, 4.5]}}',
    '{"id_str": "3", "created_at": "yesterday"}',
    '{"id_str": "4", "retweet_count": "1.2K"}',
    '{"text": "no id"}',
    '{"id_str": "5", "text": "trunc',
    "",
    "<html>error</html>",
]


def test_landing_types_and_quarantine(spark):
    run = new_run_dir(spark, "test-landing")
    rows = [("f1", i, line) for i, line in enumerate(LINES)]
    spark.createDataFrame(rows, STATUS_JSON_SCHEMA).write.parquet(f"{run}/in")
    lines = spark.readStream.schema(STATUS_JSON_SCHEMA).parquet(f"{run}/in")
    landing.land_stream(lines, f"{run}/landed", f"{run}/ck")
    good = {r.id_str: r for r in landing.read_landed(spark, f"{run}/landed").collect()}
    assert sorted(good) == ["1", "2", "3"]
    assert good["1"].created_at.replace(tzinfo=dt.timezone.utc) == dt.datetime(
        2026, 4, 2, 12, 40, 27, tzinfo=dt.timezone.utc)
    assert good["2"].created_at.replace(tzinfo=dt.timezone.utc) == dt.datetime(
        2026, 4, 2, 17, 40, 27, 500000, tzinfo=dt.timezone.utc)
    assert good["3"].created_at is None and good["1"].user.followers_count == 3
    assert good["2"].coordinates.coordinates == [-74.0, 4.5]
    bad = {r.line_no: r.reason for r in landing.read_quarantine(spark, f"{run}/landed").collect()}
    assert bad == {3: "wrong_type", 4: "no_id", 5: "not_object", 6: "not_object",
                   7: "not_object"}
    # A second run over the same landed files reads nothing again.
    landing.land_stream(spark.readStream.schema(STATUS_JSON_SCHEMA).parquet(f"{run}/in"),
                        f"{run}/landed", f"{run}/ck")
    assert landing.read_landed(spark, f"{run}/landed").count() == 3


def test_landing_files_at_any_depth(spark, tmp_path):
    folder, out = tmp_path / "in coming+", new_run_dir(spark, "test-files")
    # Made up for the test: whole seconds as times, a carriage return, and a file with odd characters.
    files = {"2026/04/02/12/a b+c%20.jsonl": ['{"id_str": "1", "created_at": 1775133627}', "", LINES[0]],
             "top.jsonl": [LINES[3], '{"id_str": "6", "text": "x"}\r', '{"id_str": "7", "created_at": 1.5}']}
    for name, lines in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text("".join(f"{line}\n" for line in lines), newline="")
    landed = landing.land_status_files(spark, str(folder), out).orderBy("id_str", "created_at").collect()
    first = "2026/04/02/12/a b+c%20.jsonl"
    assert [(r.file_name, r.id_str) for r in landed] == [(first, "1"), (first, "1"), ("top.jsonl", "6")]
    assert {r.created_at.replace(tzinfo=dt.timezone.utc).isoformat() for r in landed[:2]} == {
        "2026-04-02T12:40:27+00:00"}
    bad = landing.read_quarantine(spark, f"{out}/landed").collect()
    assert sorted((r.file_name, r.line, r.reason) for r in bad) == [
        (first, "", "not_object"), ("top.jsonl", LINES[3], "wrong_type"),
        ("top.jsonl", files["top.jsonl"][2], "wrong_type")]
    # Only a file added since is landed by the next run, though it looks old.
    (folder / "late").mkdir()
    (folder / "late/x.jsonl").write_text(f"{LINES[1]}\n{LINES[1]}\n")
    os.utime(folder / "late/x.jsonl", (1, 1))
    assert landing.land_status_files(spark, str(folder), out).count() == 5
    assert landing.land_status_files(spark, str(folder), out).count() == 5


def test_text_files_are_whole_and_listed_by_few_tasks(spark, tmp_path):
    names = [f"{i % 50}/{i}.txt" for i in range(400)]
    lines = spark.createDataFrame([(n, line) for n in names for line in ("a", "b")], "file string, value string")
    for _ in range(2):
        text_files.write_text_files(lines.repartition(3, "file").sortWithinPartitions("file", "value"), str(tmp_path))
    assert {str(f.relative_to(tmp_path)) for f in tmp_path.rglob("*") if f.is_file()} == set(names)
    assert (tmp_path / names[0]).read_text() == "a\nb\n"
    before = spark.conf.get(text_files.LISTING_TASKS)
    spark.sparkContext.setJobGroup("listing", "")
    with text_files.few_listing_tasks(spark):
        spark.read.option("recursiveFileLookup", "true").text(str(tmp_path))
    assert spark.conf.get(text_files.LISTING_TASKS) == before
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    assert 0 < sum(tracker.getStageInfo(s).numTasks for s in stages) <= 8 * spark.sparkContext.defaultParallelism
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_text_files_are_read_as_spark_reads_them(spark, tmp_path):
    # Made-up lines: an empty one, a carriage return, bytes that aren't UTF-8, no line feed at the end.
    content = {"a=1/x.txt": b"one\n\ntwo\r\n", "a=1/b=2/y.txt": b"caf\xc3\xa9 \xff\nlast", "z.txt": b"top\n",
               "a=1/.hidden": b"no\n", "_log/0": b"no\n", "a=3/empty.txt": b""}
    for name, data in (content | {f"n={i}/x.txt": b"many\n" for i in range(300)}).items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(data)
    lines = text_files.read_text_files(spark, str(tmp_path))
    plain = spark.read.option("recursiveFileLookup", "true").text(str(tmp_path), lineSep="\n")
    as_bytes = "cast(value as binary) as value"
    assert sorted(bytes(r.value) for r in lines.selectExpr(as_bytes).collect()) == sorted(
        bytes(r.value) for r in plain.selectExpr(as_bytes).collect())
    assert lines.where("value = 'last'").first().file == f"{tmp_path}/a=1/b=2/y.txt"
    assert topic_jobs.read_archive(spark, str(tmp_path)).inputFiles() == []
