"""The project end to end: landed JSON lines -> enriched topic -> window archive.

Three chained, checkpointed streams.  Each stage reads the previous stage's
sink folder as a stream, so a bounded run of any stage can stop and resume
without loss, and a restart with no new input adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.functions.payload import with_parsed_body
from chirpflow.functions.sentiment import Lexicon
from chirpflow.schemas import RECORD_FIELDS
from chirpflow.session import new_run_dir, use_utc
from chirpflow.sources.tables import read_table, stream_table
from chirpflow.streaming import landing, topic_jobs


def collect_to_archive(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                       time_limit: float | None = None) -> DataFrame:
    """Run the chain over the status_json table; return the archived records."""
    use_utc(spark)
    run = run_dir or new_run_dir(spark, "collect")
    ck = f"{run}/_checkpoints"
    landing.land_stream(stream_table(spark, data_dir, "status_json"), f"{run}/landed",
                        f"{ck}/landing", time_limit)
    lex = Lexicon.from_table(read_table(spark, data_dir, "lexicon"))
    topic_jobs.stream_enriched_to_topic(landing.stream_landed(spark, f"{run}/landed"), lex, f"{run}/topic", f"{ck}/enrich",
                                        time_limit=time_limit)
    topic_jobs.archive_stream(topic_jobs.stream_topic_folder(spark, f"{run}/topic"),
                              f"{run}/archive", f"{ck}/archive", time_limit=time_limit)
    return archived_records(spark, f"{run}/archive")


def archived_records(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Archive lines split at the last comma, bodies parsed back into records."""
    lines = topic_jobs.split_archive_line(topic_jobs.read_archive(spark, archive_dir))
    parsed = with_parsed_body(lines, data="body", body="body")
    return parsed.select(*[F.col(f"_p.{f}").alias(f) for f in RECORD_FIELDS],
                         "window_start", "shard_id")
