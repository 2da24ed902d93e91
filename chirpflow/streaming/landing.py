"""Land raw status JSON lines as typed statuses, quarantining bad lines.

One checkpointed stream parses each line once and writes it to one table, good lines as typed
statuses under ``route=good`` and others with their reason under ``route=quarantine``.  The
file sink makes both exactly-once together, and a restart re-reads no file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.functions import json_checks as J
from chirpflow.functions.status_json import is_good, line_outcome, status_from_variant
from chirpflow.schemas import STATUS_SCHEMA
from chirpflow.session import new_run_dir, qualified_path, use_utc
from chirpflow.sources.tables import FILES_PER_TRIGGER, read_table, stream_table
from chirpflow.streaming.runner import run_until_caught_up
from chirpflow.streaming.text_files import few_listing_tasks
from pyspark.sql import types as T

#: Line files are small, and each micro-batch takes a second or more whatever it holds.
LINE_FILES_PER_TRIGGER = 10_000

LANDED_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + [f for f in STATUS_SCHEMA.fields if f.name != "collected_at"])

GOOD, QUARANTINE = "good", "quarantine"
ROUTED_SCHEMA = T.StructType(
    [*LANDED_SCHEMA, *(T.StructField(c, T.StringType()) for c in ("line", "reason", "route"))])


def _with_outcome(lines: DataFrame, epoch_times: bool = False) -> DataFrame:
    return (lines.withColumn("_v", J.parse_variant(F.col("line")))
            .withColumn("outcome", line_outcome(F.col("_v"), epoch_times)))


def routed_lines(lines: DataFrame, epoch_times: bool = False) -> DataFrame:
    """Every line once: the fields of a good one, or the text of a bad one and its reason."""
    parsed = _with_outcome(lines, epoch_times).withColumn("_good", is_good(F.col("outcome")))
    good, bad = F.col("_good"), ~F.col("_good")
    return parsed.select(
        "file_name", "line_no",
        *[F.when(good, c).alias(f.name) for c, f in zip(
            status_from_variant(F.col("_v"), epoch_times), LANDED_SCHEMA[2:], strict=True)],
        F.when(bad, F.col("line")).alias("line"), F.when(bad, F.col("outcome")).alias("reason"),
        F.when(good, F.lit(GOOD)).otherwise(F.lit(QUARANTINE)).alias("route"))


def land_stream(lines_stream: DataFrame, output_dir: str, checkpoint_dir: str,
                time_limit: float | None = None, epoch_times: bool = False) -> None:
    """Lands lines; with ``epoch_times``, a time may also be a whole number of seconds."""
    writer = (routed_lines(lines_stream, epoch_times).writeStream.format("parquet")
              .outputMode("append").partitionBy("route").option("checkpointLocation", checkpoint_dir))
    with few_listing_tasks(lines_stream.sparkSession):
        run_until_caught_up(writer, output_dir, time_limit)


def read_landed(spark: SparkSession, output_dir: str) -> DataFrame:
    """The typed statuses of a landing."""
    landed = spark.read.schema(ROUTED_SCHEMA).parquet(output_dir)
    return landed.where(F.col("route") == GOOD).select(*LANDED_SCHEMA.names)


def stream_landed(spark: SparkSession, output_dir: str) -> DataFrame:
    """The typed statuses of a landing, as they arrive."""
    landed = spark.readStream.schema(ROUTED_SCHEMA).option(
        "maxFilesPerTrigger", str(FILES_PER_TRIGGER)).parquet(output_dir)
    return landed.where(F.col("route") == GOOD).select(*LANDED_SCHEMA.names)


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """The bad lines of a landing, each with its reason."""
    landed = spark.read.schema(ROUTED_SCHEMA).parquet(output_dir)
    return landed.where(F.col("route") == QUARANTINE).select("file_name", "line_no", "line", "reason")


def stream_line_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all text files at any depth below ``folder``, with the files' relative paths.

    Only a line feed ends a line.  Files of any age are taken, as copied ones may be old.
    Lines have no number: a large file is read in parts.
    """
    lines = (spark.readStream.format("text").option("recursiveFileLookup", "true")
             .option("lineSep", "\n").option("maxFileAge", "36500d")
             .option("maxFilesPerTrigger", str(LINE_FILES_PER_TRIGGER)).load(folder))
    # Paths come as URLs, in which only a plus sign stands for itself and must be kept.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    root = qualified_path(spark, folder)
    return lines.select(F.substr(path, F.lit(len(root) + 2)).alias("file_name"),
                        F.lit(None).cast("long").alias("line_no"), F.col("value").alias("line"))


def land_status_files(spark: SparkSession, folder: str, output_dir: str | None = None,
                      time_limit: float | None = None) -> DataFrame:
    """Land all JSON-lines files below ``folder``; return the typed statuses.

    Pass the same ``output_dir`` again to land only files added since.
    """
    use_utc(spark)
    out = output_dir or new_run_dir(spark, "file-landing")
    land_stream(stream_line_files(spark, folder), f"{out}/landed", f"{out}/_checkpoint",
                time_limit, epoch_times=True)
    return read_landed(spark, f"{out}/landed").drop("line_no")


def land_status_json(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                     time_limit: float | None = None) -> DataFrame:
    """Land the status_json table; return the typed statuses."""
    use_utc(spark)
    out = output_dir or new_run_dir(spark, "landing")
    land_stream(stream_table(spark, data_dir, "status_json"), f"{out}/landed",
                f"{out}/_checkpoint", time_limit)
    return read_landed(spark, f"{out}/landed")


def status_json_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines per hour file and parse outcome."""
    use_utc(spark)
    o = _with_outcome(read_table(spark, data_dir, "status_json"))
    return o.groupBy("file_name", "outcome").agg(F.count(F.lit(1)).alias("lines"))
