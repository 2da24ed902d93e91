"""Whole-pipeline laws on the smallest tables."""

from pyspark.sql import functions as F

from chirpflow.functions.sentiment import Lexicon
from chirpflow.operators import records, topic
from chirpflow.plans import enrich as enrich_jobs
from chirpflow.schemas import RECORD_FIELDS
from chirpflow.session import new_run_dir
from chirpflow.sources.tables import read_table
from chirpflow.streaming import landing, pipeline, topic_jobs


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_to_topic_equals_batch(spark, small_dir):
    msgs = topic_jobs.enrich_stream_to_topic(spark, small_dir)
    parsed = topic.parse_payload(msgs)
    assert {r.status for r in parsed.select("status").distinct().collect()} == {"ok"}
    assert parsed.where(F.col("message_id") != F.col("id_tweet")).count() == 0
    assert _same(parsed.select(*RECORD_FIELDS), enrich_jobs.enrich_statuses(spark, small_dir))


def test_collect_to_archive_law(spark, small_dir):
    run = new_run_dir(spark, "test-collect")
    got = pipeline.collect_to_archive(spark, small_dir, run_dir=run)
    lex = Lexicon.from_table(read_table(spark, small_dir, "lexicon"))
    landed = landing.read_landed(spark, f"{run}/landed")
    assert _same(got.select(*RECORD_FIELDS), records.enrich(landed, lex))
    before = got.count()
    # Restarting the whole chain with no new input adds nothing.
    assert pipeline.collect_to_archive(spark, small_dir, run_dir=run).count() == before
