"""Enrich to topic, publish, drain, and archive: the file-backed topic jobs.

A topic is a folder of Parquet envelopes (message_id, publish_time, data).
Each folder has one writer: a streaming sink owns its folder through its
commit log, so batch appends go to folders no stream writes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.functions.payload import STATUS_OK, decode_body, with_parsed_body
from chirpflow.functions.sentiment import Lexicon
from chirpflow.operators import filters, records, topic
from chirpflow.schemas import ENVELOPE_SCHEMA, RECORD_FIELDS
from chirpflow.session import new_run_dir, path_exists, use_utc
from chirpflow.sources.tables import FILES_PER_TRIGGER, read_table, stream_table
from chirpflow.streaming.runner import run_until_caught_up
from chirpflow.streaming.text_files import few_listing_tasks, mounted_path, read_text_files, write_text_files

ARCHIVE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
FOLDER_TIME_FORMAT = "yyyyMMddHHmm"
ARCHIVE_PARTITIONS = ["window_start", "window_end", "shard_id"]
#: How readers of partitioned folders expect a missing value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
ARCHIVED_FILE = "/" + "/".join(f"{c}=([^/]*)" for c in ARCHIVE_PARTITIONS) + "/[^/]*$"


def read_topic_folder(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def stream_topic_folder(spark: SparkSession, path: str) -> DataFrame:
    return (spark.readStream.schema(ENVELOPE_SCHEMA)
            .option("maxFilesPerTrigger", str(FILES_PER_TRIGGER)).parquet(path))


def stream_enriched_to_topic(statuses_stream: DataFrame, lexicon: Lexicon, topic_dir: str,
                             checkpoint_dir: str,
                             languages: Sequence[str] = filters.DEFAULT_LANGUAGES,
                             keywords: Sequence[str] = filters.DEFAULT_KEYWORDS,
                             time_limit: float | None = None):
    """Enrich a status stream and append one envelope per record to a topic.

    message_id is the status id; publish_time is the micro-batch time.
    """
    envelopes = topic.to_envelopes(records.enrich(statuses_stream, lexicon, languages, keywords))
    writer = (envelopes.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir))
    return run_until_caught_up(writer, topic_dir, time_limit)


def enrich_stream_to_topic(spark: SparkSession, data_dir: str, topic_dir: str | None = None,
                           checkpoint_dir: str | None = None,
                           time_limit: float | None = None) -> DataFrame:
    """Stream statuses through the enrichment into a topic folder; read it back."""
    use_utc(spark)
    run = new_run_dir(spark, "enrich-stream") if topic_dir is None else None
    topic_dir = topic_dir or f"{run}/topic"
    checkpoint_dir = checkpoint_dir or f"{run or topic_dir}/_checkpoints/enrich"
    lex = Lexicon.from_table(read_table(spark, data_dir, "lexicon"))
    stream_enriched_to_topic(stream_table(spark, data_dir, "statuses"), lex, topic_dir,
                             checkpoint_dir, time_limit=time_limit)
    return read_topic_folder(spark, topic_dir)


def publish(records_df: DataFrame, topic_dir: str) -> None:
    """Append one envelope per record (no key, no deduplication).  A failed
    write raises, so the job fails with it."""
    topic.to_envelopes(records_df).write.mode("append").parquet(topic_dir)


def publish_records(spark: SparkSession, data_dir: str, topic_dir: str | None = None) -> DataFrame:
    """Publish the enriched records of the statuses table once; read the topic back."""
    use_utc(spark)
    topic_dir = topic_dir or f"{new_run_dir(spark, 'publish')}/topic"
    lex = Lexicon.from_table(read_table(spark, data_dir, "lexicon"))
    publish(records.enrich(read_table(spark, data_dir, "statuses"), lex), topic_dir)
    return read_topic_folder(spark, topic_dir)


def missing_records(records_df: DataFrame, messages: DataFrame) -> DataFrame:
    """Records whose status no readable message of a topic holds."""
    held = topic.parse_payload(messages).where(F.col("status") == STATUS_OK).select("id_tweet")
    return records_df.join(held, "id_tweet", "left_anti").select(*records_df.columns)


def backfill(records_df: DataFrame, topic_dir: str) -> DataFrame:
    """Publishes the records that a topic lacks; returns the new messages.

    All messages of one status are written to one file, and a file appears as a whole.  So an
    interrupted run leaves each status published or still missing, and the next run, which
    looks at the topic again, publishes the rest and repeats nothing.  A stream that owns the
    topic's folder must not write to it at the same time.
    """
    spark = records_df.sparkSession
    started = spark.range(1).select(F.current_timestamp().alias("t")).first().t
    missing = missing_records(records_df, read_topic_folder(spark, topic_dir))
    topic.to_envelopes(missing, F.lit(started)).repartition("message_id").write.mode("append").parquet(
        topic_dir)
    return read_topic_folder(spark, topic_dir).where(F.col("publish_time") == F.lit(started))


def drain(topic_stream: DataFrame, subscription_dir: str,
          time_limit: float | None = None) -> DataFrame:
    """Consume what the subscription has not yet returned and return it decoded.

    The subscription is a checkpoint; a committed micro-batch is an
    acknowledgement.  Each batch is written under its batch id with
    overwrite, so a batch replayed after a failure replaces itself.  Batches
    that a failed run had acknowledged are returned by the next run.
    """
    spark = topic_stream.sparkSession
    delivered = f"{subscription_dir}/delivered"
    returned = f"{subscription_dir}/returned"

    def deliver(batch: DataFrame, batch_id: int) -> None:
        (batch.select("message_id", "publish_time", decode_body("data").alias("body"))
         .write.mode("overwrite").parquet(f"{delivered}/batch={batch_id}"))

    writer = (topic_stream.writeStream.foreachBatch(deliver)
              .option("checkpointLocation", f"{subscription_dir}/checkpoint"))
    run_until_caught_up(writer, None, time_limit)
    schema = "message_id string, publish_time timestamp, body string"
    if not path_exists(spark, delivered):
        return spark.createDataFrame([], schema)

    def last_batch(folder: str) -> int:
        if not path_exists(spark, folder):
            return -1
        last = spark.read.schema("batch long").parquet(folder).agg(F.max("batch")).first()[0]
        return -1 if last is None else last

    before, through = last_batch(returned), last_batch(delivered)
    if through > before:
        spark.createDataFrame([(through,)], "batch long").write.mode("append").parquet(returned)
    return (spark.read.schema(f"{schema}, batch long").parquet(delivered)
            .where((F.col("batch") > before) & (F.col("batch") <= through)).drop("batch"))


def drain_subscription(spark: SparkSession, data_dir: str, subscription: str = "archive",
                       subscriptions_dir: str | None = None,
                       time_limit: float | None = None) -> DataFrame:
    """One run of a named subscription over the topic table."""
    use_utc(spark)
    root = subscriptions_dir or new_run_dir(spark, "subscriptions")
    return drain(stream_table(spark, data_dir, "topic_messages"),
                 f"{root}/{subscription}", time_limit)


def archive_lines(decoded: DataFrame, window: str = topic.DEFAULT_WINDOW,
                  shards: int = topic.DEFAULT_SHARDS) -> DataFrame:
    """'body,publish_time' lines of decoded messages with their folder values (stateless, so a
    late message is never dropped).  A line feed would end a line, so it becomes a space."""
    tagged = topic.tag_decoded(decoded, window, shards)
    line = F.concat(F.translate(F.coalesce(F.col("body"), F.lit("")), "\n", " "), F.lit(","),
                    F.date_format("publish_time", ARCHIVE_TIME_FORMAT))
    return tagged.select(
        line.alias("value"),
        F.date_format("window_start", FOLDER_TIME_FORMAT).alias("window_start"),
        F.date_format("window_end", FOLDER_TIME_FORMAT).alias("window_end"),
        "shard_id")


def archive_writers(spark: SparkSession) -> int:
    """Writer tasks for the archive: the shuffle width or the cluster's cores.

    An explicit count keeps adaptive execution from merging small shuffle
    partitions into one task that would then create every folder in turn.
    """
    width = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(width, spark.sparkContext.defaultParallelism)


def write_archive_folders(lines: DataFrame, archive_dir: str, name: str) -> None:
    """Write ``lines`` to text files called ``name``, one in each of their folders."""
    folders = [F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit(NO_VALUE)))
               for c in ARCHIVE_PARTITIONS]
    file = F.concat_ws("/", *folders, F.lit(name)).alias("file")
    write_text_files(lines.select(file, "value").sortWithinPartitions("file"), archive_dir)


def archive_stream(topic_stream: DataFrame, archive_dir: str, checkpoint_dir: str,
                   window: str = topic.DEFAULT_WINDOW, shards: int = topic.DEFAULT_SHARDS,
                   time_limit: float | None = None,
                   transform: Callable[[DataFrame], DataFrame] | None = None):
    """Window archive as a checkpointed stream of text files in
    window_start=/window_end=/shard_id= folders, one file per folder and batch.

    ``transform`` maps decoded messages (message_id, publish_time, body) to the same columns and
    may change, drop or multiply rows.  An interrupted batch is written again by the next run, so
    it should give the same rows for the same messages.
    """
    spark = topic_stream.sparkSession
    writers = archive_writers(spark)
    decoded = topic.decode_payload(topic_stream).drop("valid")
    lines = archive_lines(transform(decoded) if transform else decoded, window, shards)
    lines = lines.repartition(writers, *ARCHIVE_PARTITIONS)
    mounted = mounted_path(spark, archive_dir)
    # Readers of a folder with a sink's log see only the files in that log.
    if mounted and not path_exists(spark, f"{archive_dir}/_spark_metadata"):
        Path(mounted).mkdir(parents=True, exist_ok=True)
        writer = lines.writeStream.foreachBatch(
            lambda batch, number: write_archive_folders(batch, mounted, f"batch-{number}.txt"))
        return run_until_caught_up(writer.option("checkpointLocation", checkpoint_dir), None, time_limit)
    writer = (lines.writeStream.format("text").outputMode("append")
              .partitionBy(*ARCHIVE_PARTITIONS).option("checkpointLocation", checkpoint_dir))
    return run_until_caught_up(writer, archive_dir, time_limit)


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Archived lines with their folder values, taken from each file's path.

    Left to find the values itself, Spark takes a time that grows with the square of the number
    of folders.
    """
    mounted = mounted_path(spark, archive_dir)
    if mounted and Path(mounted).is_dir() and not path_exists(spark, f"{archive_dir}/_spark_metadata"):
        lines = read_text_files(spark, mounted)
    else:
        with few_listing_tasks(spark):
            lines = spark.read.schema("value string").option("recursiveFileLookup", "true").text(
                archive_dir, lineSep="\n").select("value", F.col("_metadata.file_path").alias("file"))
    start, end, shard = (F.nullif(F.regexp_extract("file", ARCHIVED_FILE, i + 1), F.lit(NO_VALUE))
                         for i in range(len(ARCHIVE_PARTITIONS)))
    return lines.select("value", start.alias("window_start"), end.alias("window_end"),
                        shard.try_cast("int").alias("shard_id"))


def archive_topic_windows(spark: SparkSession, data_dir: str, archive_dir: str | None = None,
                          checkpoint_dir: str | None = None, window: str = topic.DEFAULT_WINDOW,
                          shards: int = topic.DEFAULT_SHARDS,
                          time_limit: float | None = None, input_topic: str | None = None,
                          transform: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Archive the topic; return every archived line with its folder values.

    The topic is the folder ``input_topic``, or else the topic table; for ``transform`` see
    ``archive_stream``.
    """
    use_utc(spark)
    run = new_run_dir(spark, "archive")
    archive_dir = archive_dir or f"{run}/archive"
    checkpoint_dir = checkpoint_dir or f"{run}/_checkpoints/archive"
    source = (stream_topic_folder(spark, input_topic) if input_topic
              else stream_table(spark, data_dir, "topic_messages"))
    archive_stream(source, archive_dir, checkpoint_dir, window, shards, time_limit, transform)
    return read_archive(spark, archive_dir).select(
        "window_start", "window_end", "shard_id", F.col("value").alias("line"))


def split_archive_line(lines: DataFrame) -> DataFrame:
    """Body before the last comma, publish time after it."""
    body = F.regexp_extract("value", "(?s)^(.*),([^,]*)$", 1)
    when = F.try_to_timestamp(F.regexp_extract("value", "(?s)^(.*),([^,]*)$", 2),
                              F.lit(ARCHIVE_TIME_FORMAT))
    return lines.select("window_start", "window_end", "shard_id", body.alias("body"),
                        when.alias("publish_time"))


def archive_read_back(spark: SparkSession, data_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Archive the topic with default settings, then read it back into
    (body, publish_time) and the folder values."""
    use_utc(spark)
    if archive_dir is None:
        archive_dir = f"{new_run_dir(spark, 'archive')}/archive"
        archive_stream(stream_table(spark, data_dir, "topic_messages"), archive_dir,
                       f"{archive_dir}_checkpoint")
    return split_archive_line(read_archive(spark, archive_dir))


def archive_transformed_topic(spark: SparkSession, data_dir: str, archive_dir: str | None = None,
                              checkpoint_dir: str | None = None,
                              transform: Callable[[DataFrame], DataFrame]
                              = topic.without_personal_details) -> DataFrame:
    """Archive the topic after a transform, by default one that removes personal details; read
    the archive back into records."""
    use_utc(spark)
    run = new_run_dir(spark, "transformed-archive")
    archive_dir = archive_dir or f"{run}/archive"
    archive_stream(stream_table(spark, data_dir, "topic_messages"), archive_dir,
                   checkpoint_dir or f"{run}/_checkpoint", transform=transform)
    lines = split_archive_line(read_archive(spark, archive_dir))
    return with_parsed_body(lines, data="body", body="body").select(
        "window_start", "window_end", "shard_id", "publish_time",
        *[F.col(f"_p.{f}").alias(f) for f in RECORD_FIELDS])


def key_value_lines(df: DataFrame) -> DataFrame:
    body = F.coalesce(decode_body("data"), F.lit(""))
    return df.select(F.concat(F.col("message_id"), F.lit(","), body).alias("value"))


def archive_topic_key_value(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                            checkpoint_dir: str | None = None) -> DataFrame:
    """'message_id,body' lines as a checkpointed stream; read back and split
    at the first comma."""
    use_utc(spark)
    run = new_run_dir(spark, "key-value")
    output_dir = output_dir or f"{run}/lines"
    writer = (key_value_lines(stream_table(spark, data_dir, "topic_messages"))
              .writeStream.format("text").outputMode("append")
              .option("checkpointLocation", checkpoint_dir or f"{run}/_checkpoints/kv"))
    run_until_caught_up(writer, output_dir)
    lines = spark.read.schema("value string").text(output_dir, lineSep="\n")
    return lines.select(
        F.regexp_extract("value", "(?s)^([^,]*),(.*)$", 1).alias("key"),
        F.regexp_extract("value", "(?s)^([^,]*),(.*)$", 2).alias("value"),
        F.col("value").alias("line"))


def archive_payload_text(spark: SparkSession, data_dir: str,
                         output_dir: str | None = None) -> DataFrame:
    """Each decodable payload as one plain text line; read back."""
    use_utc(spark)
    output_dir = output_dir or f"{new_run_dir(spark, 'payload-text')}/lines"
    bodies = read_table(spark, data_dir, "topic_messages").select(
        decode_body("data").alias("value")).where(F.col("value").isNotNull())
    bodies.write.mode("errorifexists").text(output_dir)
    return spark.read.schema("value string").text(output_dir, lineSep="\n").select(F.col("value").alias("line"))
