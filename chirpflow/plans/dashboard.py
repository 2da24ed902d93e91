"""Totals and checks behind the dashboard of the tracked conversation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.functions.text import cleaned_status_text, score_tokens, with_cleaned_text
from chirpflow.operators import campaigns, filters, intervals
from chirpflow.operators.labels import majority_labels
from chirpflow.plans.common import lexicon, statuses, table
from chirpflow.plans.reports import deduped, scored, tracked_keywords
from chirpflow.plans.topic import control_run_schedule

#: How long a triggered collection runs.
RUN_SECONDS = 5000


def dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked statuses by day, keyword and language, with every subtotal.

    A status counts under each keyword that it mentions, but once where keyword isn't kept: it
    gives one row for each keyword and one for all of them.
    """
    keywords = tracked_keywords(spark, data_dir)
    kept = deduped(spark, data_dir, ["created_at", "text", "lang", "retweet_count", "favorite_count"],
                   ["id_str"])
    hits = F.filter(F.array(*[F.when(filters.mentions_keyword(F.col("text"), k), F.lit(k)) for k in keywords]),
                    lambda k: k.isNotNull()) if keywords else F.array().cast("array<string>")
    tracked = scored(kept.withColumn("keywords", hits).where(F.size("keywords") > 0), lexicon(spark, data_dir))
    every = F.concat(F.array(F.lit(None).cast("string")), F.col("keywords"))
    rows = tracked.select(
        F.to_date("created_at").alias("day"), "lang", F.col("user.id_str").alias("author"), "polarity",
        (F.coalesce("retweet_count", F.lit(0)) + F.coalesce("favorite_count", F.lit(0))).alias("engagement"),
        F.posexplode(every).alias("place", "keyword")).withColumn("by_keyword", F.col("place") > 0)
    # One row for each author first, so that a busy one is small before the subtotals multiply it.
    by_author = rows.groupBy("by_keyword", "keyword", "day", "lang", "author").agg(
        F.count("*").alias("statuses"), F.sum("engagement").alias("engagement"),
        F.sum("polarity").alias("polarity"), F.count("polarity").alias("scored"))
    return spark.sql("""
        select grouping(day) = 0 as by_day, by_keyword, grouping(lang) = 0 as by_lang, day, keyword, lang,
               sum(statuses) as statuses, count(distinct author) as authors, sum(engagement) as engagement,
               try_divide(sum(polarity), sum(scored)) as avg_polarity
        from {authors}
        group by by_keyword, keyword, grouping sets ((day, lang), (day), (lang), ())""", authors=by_author)


def run_spans(spark: SparkSession, data_dir: str, run_seconds: float = RUN_SECONDS) -> DataFrame:
    """Times when a triggered collection run was active."""
    return intervals.merged_spans(control_run_schedule(spark, data_dir), F.col("event_time"), run_seconds)


def collection_coverage_by_day(spark: SparkSession, data_dir: str,
                               run_seconds: float = RUN_SECONDS) -> DataFrame:
    """How much of each day, and of its tracked statuses, collection runs covered."""
    spans = run_spans(spark, data_dir, run_seconds)
    tracked = filters.filter_track(filters.filter_language(statuses(spark, data_dir))).select(
        "id_str", "created_at")
    marked = intervals.mark_active(tracked, F.col("created_at"), spans, "caught", run_seconds)
    found = marked.groupBy(F.to_date("created_at").alias("day"), "id_str").agg(
        F.bool_or("caught").alias("caught")).groupBy("day").agg(
            F.count("*").alias("statuses"), F.count_if("caught").alias("caught"))
    covered = intervals.split_by(spans, intervals.DAY, "number").groupBy("number").agg(
        (F.sum(F.col("span_end") - F.col("span_start")) / intervals.SECOND).alias("seconds"))
    return found.join(covered, F.unix_date("day") == F.col("number"), "left").select(
        "day", F.coalesce("seconds", F.lit(0.0)).alias("covered_seconds"), "statuses", "caught",
        (F.col("caught") / F.col("statuses")).alias("caught_share"))


def find_collection_outages(spark: SparkSession, data_dir: str, run_seconds: float = RUN_SECONDS,
                            min_gap: float = 60) -> DataFrame:
    """Spans in which a collection run was active but received nothing."""
    pieces = intervals.silent_pieces(run_spans(spark, data_dir, run_seconds), statuses(spark, data_dir),
                                     F.col("collected_at"), min_gap)
    seconds = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / intervals.SECOND
    return pieces.select("gap_start", "gap_end", seconds.alias("seconds"), "resumed")


def suggest_lexicon_terms(spark: SparkSession, data_dir: str, min_authors: int = 5) -> DataFrame:
    """Scores for words that the lexicon lacks, learned from human labels.

    Averages are taken for each author first, so a busy account weighs no more than others.
    """
    lex = lexicon(spark, data_dir)
    value = F.expr("case label when 'negative' then -1 when 'neutral' then 0 when 'positive' then 1 end")
    labels = majority_labels(table(spark, data_dir, "annotations")).select("id_str", value.alias("value"))
    words = F.array_distinct(F.filter(score_tokens(cleaned_status_text("text")),
                                      lambda t: lex.lookup(t).isNull()))
    # Versions of one status: few, and mostly equal.
    held = statuses(spark, data_dir).select("id_str", "text", F.col("user.id_str").alias("author")).join(
        labels.where("value is not null"), "id_str").groupBy("id_str", "value").agg(
            F.collect_set("author").alias("authors"), F.array_distinct(F.flatten(
                F.collect_set(F.coalesce(words, F.array())))).alias("words"))
    each = held.select("value", F.posexplode("authors").alias("place", "author"), "words").select(
        "value", "place", "author", F.explode("words").alias("word"))
    by_author = each.groupBy("word", "author").agg(
        F.avg("value").alias("polarity"), F.avg(F.abs("value")).alias("subjectivity"),
        F.count_if(F.col("place") == 0).alias("statuses"))
    return by_author.groupBy("word").agg(
        F.count("*").alias("authors"), F.sum("statuses").alias("statuses"),
        F.avg("polarity").alias("polarity"), F.avg("subjectivity").alias("subjectivity")).where(
            F.col("authors") >= min_authors)


def coordinated_accounts(spark: SparkSession, data_dir: str, min_texts: int = 2) -> DataFrame:
    """Groups of accounts that post the same texts as one another; retweets don't count."""
    posts = statuses(spark, data_dir).where(~F.coalesce(F.col("text").startswith("RT @"), F.lit(False))).select(
        F.col("user.id_str").alias("user_id"), "text")
    cleaned = with_cleaned_text(posts, "cleaned").select("user_id", F.col("cleaned").alias("text"))
    return campaigns.coordinated_accounts(cleaned.where("text != ''"), min_texts)
