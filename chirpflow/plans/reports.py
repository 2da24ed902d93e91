"""Reports over statuses: volume, authors, language, sentiment, time.

Unless a report says otherwise it reads the deduplicated statuses (one row
per status id, its latest collected version).  Every aggregation is a
``groupBy`` with partial (map-side) aggregation, so a hot author or a hot
day does not concentrate rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chirpflow.functions.sentiment import Lexicon
from chirpflow.functions.text import (
    clean_text, code_points, hashtags, mentions, retweet_source, score_tokens,
    strip_non_ascii, with_cleaned_text)
from chirpflow.operators import filters, ranking
from chirpflow.operators.dedupe import dedupe_statuses as _dedupe, id_number
from chirpflow.operators.records import add_scores
from chirpflow.plans.common import lexicon, statuses, table


def _day():
    """UTC date of created_at."""
    return F.to_date("created_at").alias("day")


def deduped(spark: SparkSession, data_dir: str, columns: list[str] | None = None,
            user_fields: list[str] | None = None) -> DataFrame:
    """Deduplicated statuses, limited to the columns (and user fields) a job reads."""
    return _dedupe(statuses(spark, data_dir), columns, user_fields)


def dedupe_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduped(spark, data_dir)


def scored(df: DataFrame, lex: Lexicon) -> DataFrame:
    """Add cleaned_tweet, polarity and subjectivity."""
    return add_scores(df.withColumn("cleaned_tweet", clean_text(strip_non_ascii("text"))), lex)


def _scored_deduped(spark: SparkSession, data_dir: str, columns: list[str] | None = None,
                    user_fields: list[str] | None = None, with_text: bool = False) -> DataFrame:
    """Deduplicated statuses with their scores.

    Only null and '' texts have null scores.  ``with_text`` drops them by the text: a filter on
    a score would clean and score every text once more.
    """
    s = deduped(spark, data_dir, columns, user_fields)
    return scored(s.where(F.col("text") != "") if with_text else s, lexicon(spark, data_dir))


def sentiment_by_day_language(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _scored_deduped(spark, data_dir, ["created_at", "lang", "text"])
    return s.groupBy(_day(), "lang").agg(
        F.count(F.lit(1)).alias("statuses"), F.avg("polarity").alias("avg_polarity"),
        F.avg("subjectivity").alias("avg_subjectivity"))


def retweet_share_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    s = deduped(spark, data_dir, ["created_at", "text", "retweeted"])
    rt_text = F.coalesce(F.col("text").startswith("RT @"), F.lit(False))
    agg = s.groupBy(F.date_trunc("hour", "created_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("statuses"),
        F.count_if(rt_text).alias("rt_text"),
        F.count_if(F.coalesce(F.col("retweeted"), F.lit(False))).alias("rt_flag"))
    return agg.withColumn("rt_share", F.col("rt_text") / F.col("statuses"))


def language_mix_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = deduped(spark, data_dir, ["created_at", "lang"]).groupBy(_day(), "lang").agg(
        F.count(F.lit(1)).alias("statuses"))
    # The window runs over the aggregate (days x languages), not over statuses.
    day_total = F.sum("statuses").over(Window.partitionBy("day"))
    return counts.withColumn("share", F.col("statuses") / day_total)


def most_active_users(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    s = deduped(spark, data_dir, ["created_at"], ["id_str", "screen_name"])
    per_user = s.groupBy(F.col("user.id_str").alias("user_id")).agg(
        F.count(F.lit(1)).alias("statuses"),
        F.max_by("user.screen_name", F.struct("created_at", id_number(), "id_str"))
        .alias("screen_name"))
    top = ranking.top_k(per_user, [F.col("statuses").desc(), F.col("user_id").asc()], k)
    return top.select("rank", "user_id", "screen_name", "statuses")


def user_engagement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    s = deduped(spark, data_dir, ["created_at", "retweet_count", "favorite_count"],
                ["id_str", "followers_count"])
    return s.groupBy(F.col("user.id_str").alias("user_id")).agg(
        F.count(F.lit(1)).alias("statuses"), F.sum("retweet_count").alias("retweets"),
        F.sum("favorite_count").alias("favorites"),
        F.max("user.followers_count").alias("max_followers"),
        F.min("created_at").alias("first_seen"), F.max("created_at").alias("last_seen"))


def user_sentiment_profile(spark: SparkSession, data_dir: str,
                           min_statuses: int = 5) -> DataFrame:
    s = _scored_deduped(spark, data_dir, ["text"], ["id_str"], with_text=True)
    agg = s.groupBy(F.col("user.id_str").alias("user_id")).agg(
        F.count(F.lit(1)).alias("scored"), F.avg("polarity").alias("avg_polarity"),
        F.avg("subjectivity").alias("avg_subjectivity"))
    return agg.where(F.col("scored") >= min_statuses)


POLARITY_BINS = 8


def polarity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight equal polarity bins over [-1, 1]; polarity 1 falls in the last bin."""
    width = 2.0 / POLARITY_BINS
    s = _scored_deduped(spark, data_dir, ["text"], with_text=True)
    b = F.least(F.floor((F.col("polarity") + 1.0) / width), F.lit(POLARITY_BINS - 1))
    counts = s.groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("statuses"))
    bins = spark.range(POLARITY_BINS).select(F.col("id").cast("int").alias("bin"))
    return (bins.join(F.broadcast(counts), "bin", "left")
            .select("bin", (F.lit(-1.0) + F.col("bin") * width).alias("bin_low"),
                    (F.lit(-1.0) + F.col("bin") * width + width).alias("bin_high"),
                    F.coalesce("statuses", F.lit(0)).alias("statuses")))


def text_length_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    s = deduped(spark, data_dir, ["lang", "text"]).where(F.col("text").isNotNull())
    n = code_points("text")
    return s.groupBy("lang").agg(
        F.count(F.lit(1)).alias("statuses"), F.avg(n).alias("avg_chars"),
        F.max(n).cast("long").alias("max_chars"), F.count_if(F.col("text") == "").alias("empty"))


def approx_distinct_authors_by_day(spark: SparkSession, data_dir: str,
                                   rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ per day (1% standard error), mergeable across partitions."""
    return statuses(spark, data_dir).groupBy(_day()).agg(
        F.approx_count_distinct("user.id_str", rsd).alias("authors"))


def approx_followers_quantiles(spark: SparkSession, data_dir: str,
                               accuracy: int = 10_000) -> DataFrame:
    s = deduped(spark, data_dir, ["created_at"], ["followers_count"]).where(F.col("user.followers_count").isNotNull())
    q = F.percentile_approx("user.followers_count", [0.5, 0.9, 0.99], accuracy)
    agg = s.groupBy(_day()).agg(F.count(F.lit(1)).alias("statuses"), q.alias("_q"))
    return agg.select("day", "statuses", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def _tokens(df: DataFrame, min_len: int = 1) -> DataFrame:
    toks = score_tokens(clean_text(strip_non_ascii("text")))
    if min_len > 1:
        toks = F.filter(toks, lambda t: F.length(t) >= min_len)
    return df.withColumn("tokens", toks)


def approx_top_words(spark: SparkSession, data_dir: str, support: float = 0.01) -> DataFrame:
    """Words above ``support`` of all token occurrences.

    Counts are exact: a word count is a partial aggregate whose shuffle holds
    one row per word and partition, so the exact answer costs no more than a
    sketch and has zero error.
    """
    words = _tokens(deduped(spark, data_dir, ["text"]), 3).select(F.explode("tokens").alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
    total = counts.agg(F.sum("occurrences")).scalar()
    return counts.where(F.col("occurrences") > total * F.lit(support))


def sample_statuses_by_language(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                                seed: int = 17) -> DataFrame:
    """Bernoulli sample: each row kept independently with probability ``fraction``."""
    s = statuses(spark, data_dir)
    # A row's place in its file, not in its task: the split of files doesn't matter.
    draw = F.pmod(F.xxhash64("_metadata.file_name", "_metadata.row_index", F.lit(seed)),
                  F.lit(1 << 30))
    return s.where(draw < int(fraction * (1 << 30)))


def late_status_report(spark: SparkSession, data_dir: str, threshold_seconds: int = 600) -> DataFrame:
    s = statuses(spark, data_dir)
    lag_us = F.unix_micros("collected_at") - F.unix_micros("created_at")
    return s.groupBy(_day()).agg(
        F.count(F.lit(1)).alias("statuses"),
        F.count_if(lag_us > threshold_seconds * 1_000_000).alias("late"),
        F.floor(F.max(lag_us) / F.lit(1_000_000)).cast("long").alias("max_lag_seconds"))


def exact_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    # A missing time comes first, as nulls do in an order.
    posted = F.coalesce(F.unix_micros("created_at"), F.lit(-(1 << 63)))
    s = with_cleaned_text(statuses(spark, data_dir).select(
        "id_str", F.col("user.id_str").alias("user_id"), posted.alias("posted"), "text"))
    # One row per text and status and one per text and author: counting these needs no
    # further copies, and a text that very many post is still spread over the tasks.
    pairs = s.where(F.col("cleaned_tweet") != "").groupingSets(
        [["cleaned_tweet", "id_str"], ["cleaned_tweet", "user_id"]],
        "cleaned_tweet", "id_str", "user_id").agg(
        F.min("posted").alias("posted"), F.grouping("id_str").alias("of_author"))
    first = F.min(F.when(F.col("of_author") == 0, F.struct("posted", id_number(), "id_str")))
    agg = pairs.groupBy("cleaned_tweet").agg(
        F.count("id_str").alias("statuses"), F.count("user_id").alias("authors"),
        first.getField("id_str").alias("first_id"))
    return agg.where(F.col("statuses") >= 2)


def ascii_strip_loss_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    s = statuses(spark, data_dir).where(F.col("text").isNotNull() & (F.col("text") != ""))
    stripped = strip_non_ascii("text")
    return s.groupBy("lang").agg(
        F.count(F.lit(1)).alias("statuses"),
        F.count_if(F.col("text") != stripped).alias("changed"),
        F.sum(code_points("text") - code_points(stripped)).cast("long").alias("removed_chars"))


def new_authors_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    s = statuses(spark, data_dir).select(F.col("user.id_str").alias("user_id"), _day())
    active = s.groupBy("day").agg(F.count_distinct("user_id").alias("active"))
    first = (s.groupBy("user_id").agg(F.min("day").alias("day"))
             .groupBy("day").agg(F.count(F.lit(1)).alias("new")))
    return (active.join(first, "day", "left")
            .select("day", "active", F.coalesce("new", F.lit(0)).alias("new")))


def follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    s = statuses(spark, data_dir).where(F.col("user.followers_count").isNotNull())
    order = F.struct("created_at", "collected_at", id_number(), "id_str")
    agg = s.groupBy(F.col("user.id_str").alias("user_id")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.min_by("user.followers_count", order).alias("first_followers"),
        F.max_by("user.followers_count", order).alias("last_followers"))
    return (agg.where(F.col("observations") >= 2)
            .withColumn("change", F.col("last_followers") - F.col("first_followers")))


def top_engaged_statuses_by_day(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    s = deduped(spark, data_dir, ["created_at", "text", "retweet_count", "favorite_count"],
                ["id_str"]).select(
        _day(), "id_str", F.col("user.id_str").alias("user_id"),
        (F.col("retweet_count") + F.col("favorite_count")).alias("engagement"), "text")
    top = ranking.top_k_per_group(
        s, ["day"], [F.col("engagement").desc(), id_number().asc(), F.col("id_str")], k)
    return top.select("day", "rank", "id_str", "user_id", "engagement", "text")


def top_words_by_day(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    words = _tokens(deduped(spark, data_dir, ["created_at", "text"]), 3).select(_day(), F.explode("tokens").alias("word"))
    counts = words.groupBy("day", "word").agg(F.count(F.lit(1)).alias("occurrences"))
    top = ranking.top_k_per_group(
        counts, ["day"], [F.col("occurrences").desc(), F.col("word").asc()], k)
    return top.select("day", "rank", "word", "occurrences")


def top_hashtags_by_day(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    tags = deduped(spark, data_dir, ["created_at", "text"]).select(_day(), F.explode(hashtags("text")).alias("hashtag"))
    counts = tags.groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("statuses"))
    top = ranking.top_k_per_group(
        counts, ["day"], [F.col("statuses").desc(), F.col("hashtag").asc()], k)
    return top.select("day", "rank", "hashtag", "statuses")


def top_mentioned_accounts(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    m = deduped(spark, data_dir, ["text"], ["id_str"]).select(
        F.col("user.id_str").alias("user_id"), F.explode(mentions("text")).alias("account"))
    counts = m.groupBy("account").agg(F.count(F.lit(1)).alias("statuses"),
                                      F.count_distinct("user_id").alias("authors"))
    top = ranking.top_k(counts, [F.col("statuses").desc(), F.col("account").asc()], k)
    return top.select("rank", "account", "statuses", "authors")


def hashtag_pairs(spark: SparkSession, data_dir: str, min_statuses: int = 2) -> DataFrame:
    """Co-occurring hashtag pairs; pairs are formed inside one status's tags only."""
    tags = deduped(spark, data_dir, ["text"]).select(F.array_sort(hashtags("text")).alias("tags"))
    # One tag at a time with those after it, so that no array holds all pairs.
    firsts = tags.where(F.size("tags") >= 2).select("tags", F.posexplode("tags").alias("at", "tag_a"))
    pairs = firsts.select("tag_a", F.explode(F.expr("slice(tags, at + 2, size(tags))")).alias("tag_b"))
    counts = pairs.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("statuses"))
    return counts.where(F.col("statuses") >= min_statuses)


def bigram_counts(spark: SparkSession, data_dir: str, min_count: int = 5) -> DataFrame:
    toks = _tokens(deduped(spark, data_dir, ["text"])).select("tokens")
    bigrams = toks.select(F.explode(F.arrays_zip(
        F.col("tokens").alias("first"),
        F.slice("tokens", 2, F.greatest(F.size("tokens") - 1, F.lit(0))).alias("second")))
        .alias("b"))
    counts = (bigrams.where(F.col("b.second").isNotNull())
              .groupBy(F.col("b.first").alias("first"), F.col("b.second").alias("second"))
              .agg(F.count(F.lit(1)).alias("occurrences")))
    return counts.where(F.col("occurrences") >= min_count)


def lexicon_coverage_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    lex = lexicon(spark, data_dir)
    toks = _tokens(deduped(spark, data_dir, ["lang", "text"])).select(
        "lang", "tokens", F.transform("tokens", lex.lookup).alias("entries"))
    known = F.size(F.filter("entries", lambda e: e.isNotNull()))
    terms = F.size(F.filter("entries", lambda e: F.coalesce(
        e.getField("kind") == "term", F.lit(False))))
    agg = toks.groupBy("lang").agg(
        F.sum(F.size("tokens")).cast("long").alias("tokens"),
        F.sum(known).cast("long").alias("known"), F.sum(terms).cast("long").alias("terms"))
    return agg.withColumn("coverage", F.when(F.col("tokens") > 0,
                                             F.col("known") / F.col("tokens")))


def unknown_words_top(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    lex = lexicon(spark, data_dir)
    # A status is one row, so the first of its equal words counts it: no set of ids for each word.
    unknown = _tokens(deduped(spark, data_dir, ["text"])).select(
        "id_str", F.array_sort(F.filter("tokens", lambda t: lex.lookup(t).isNull())).alias("words"))
    toks = unknown.select(F.explode(F.transform("words", lambda t, i: F.struct(
        t.alias("word"), (F.col("id_str").isNotNull() & (
            (i == 0) | (F.get("words", i - 1) != t))).alias("first")))).alias("t")).select("t.*")
    counts = toks.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"),
                                      F.count_if("first").alias("statuses"))
    top = ranking.top_k(counts, [F.col("occurrences").desc(), F.col("word").asc()], k)
    return top.select("rank", "word", "occurrences", "statuses")


def geo_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _scored_deduped(spark, data_dir, ["text", "coordinates"])
    lon, lat = filters.point_longitude(), filters.point_latitude()
    g = s.select(lon.alias("lon"), lat.alias("lat"), "polarity").where(
        F.col("lon").isNotNull() & F.col("lat").isNotNull())
    return g.groupBy(F.floor("lon").cast("int").alias("cell_lon"),
                     F.floor("lat").cast("int").alias("cell_lat")).agg(
        F.count(F.lit(1)).alias("statuses"), F.avg("polarity").alias("avg_polarity"))


# White space as Python's str.isspace() defines it.
UNICODE_SPACE = ("[\\t\\n\\x0b\\x0c\\r\\x1c-\\x20\\x85\\xa0\\u1680\\u2000-\\u200a"
                 "\\u2028\\u2029\\u202f\\u205f\\u3000]+")


def normalise_location(c) -> F.Column:
    """Trim, collapse white-space runs to one space, lower-case; '' becomes null."""
    squeezed = F.trim(F.regexp_replace(c, F.lit(UNICODE_SPACE), F.lit(" ")))
    return F.nullif(F.lower(squeezed), F.lit(""))


def location_top_values(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    s = statuses(spark, data_dir)
    per_author = s.groupBy(F.col("user.id_str").alias("user_id")).agg(
        F.max_by("user.location", F.struct("created_at", id_number(), "id_str")).alias("loc"))
    norm = per_author.select(normalise_location(F.col("loc")).alias("location")) \
        .where(F.col("location").isNotNull())
    counts = norm.groupBy("location").agg(F.count(F.lit(1)).alias("authors"))
    top = ranking.top_k(counts, [F.col("authors").desc(), F.col("location").asc()], k)
    return top.select("rank", "location", "authors")


def retweet_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    s = deduped(spark, data_dir, ["text"], ["id_str", "followers_count"]).select(
        retweet_source("text").alias("source"), F.col("user.id_str").alias("user_id"),
        F.col("user.followers_count").alias("followers")).where(F.col("source").isNotNull())
    per_pair = s.groupBy("source", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("followers").alias("followers"))
    return per_pair.groupBy("source").agg(
        F.sum("n").alias("retweets"), F.count(F.lit(1)).alias("retweeters"),
        F.sum("followers").alias("audience"))


def peak_minutes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    kept = filters.filter_track(filters.filter_language(statuses(spark, data_dir)))
    counts = kept.groupBy(F.window("created_at", "1 minute").start.alias("window_start")) \
        .agg(F.count(F.lit(1)).alias("statuses"))
    top = ranking.top_k(counts, [F.col("statuses").desc(), F.col("window_start").asc()], k)
    return top.select("rank", "window_start", "statuses")


def tracked_keywords(spark: SparkSession, data_dir: str, limit: int = 10_000) -> list[str]:
    """Trimmed, case-folded, distinct keywords of the track_words table (size-checked)."""
    kw = (table(spark, data_dir, "track_words")
          .select(F.lower(F.regexp_replace("keyword", F.lit(f"^(?:{UNICODE_SPACE})+|(?:{UNICODE_SPACE})+$"),
                                            F.lit("")))
                  .alias("k"))
          .where(F.col("k") != "").distinct())
    n = kw.count()
    if n > limit:
        raise ValueError(f"{n} tracked keywords exceed the inline limit of {limit}")
    return filters.fold_keywords(sorted(r.k for r in kw.collect()))


def _keyword_matches(df: DataFrame, keywords: list[str]) -> DataFrame:
    """One row per (status row, keyword it mentions)."""
    hits = F.array(*[F.when(filters.mentions_keyword(F.col("text"), k), F.lit(k))
                     for k in keywords]) if keywords else F.array().cast("array<string>")
    return df.withColumn("keyword", F.explode(F.filter(hits, lambda x: x.isNotNull())))


def keyword_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    kws = tracked_keywords(spark, data_dir)
    m = _keyword_matches(statuses(spark, data_dir).select("id_str", "created_at", "text"), kws)
    return m.groupBy("keyword", _day()).agg(F.count_distinct("id_str").alias("statuses"))


def keyword_sentiment_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    kws = tracked_keywords(spark, data_dir)
    s = _scored_deduped(spark, data_dir, ["created_at", "text"])
    m = _keyword_matches(s, kws)
    return m.groupBy("keyword", _day()).agg(
        F.count(F.lit(1)).alias("statuses"), F.avg("polarity").alias("avg_polarity"),
        F.try_divide(F.count_if(F.col("polarity") < 0), F.count("polarity"))
        .alias("negative_share"))


def hashtag_sentiment_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _scored_deduped(spark, data_dir, ["created_at", "text"])
    t = s.select(_day(), "polarity", F.explode(hashtags("text")).alias("hashtag"))
    return t.groupBy("day", "hashtag").agg(
        F.count(F.lit(1)).alias("statuses"), F.avg("polarity").alias("avg_polarity"))


def lexicon_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    from chirpflow.operators.labels import majority_labels
    labels = majority_labels(table(spark, data_dir, "annotations"))
    s = _scored_deduped(spark, data_dir, ["text"]).select("id_str", "polarity")
    j = labels.join(s, "id_str")
    sc = (F.when(F.col("polarity").isNull(), "none").when(F.col("polarity") > 0, "positive")
          .when(F.col("polarity") < 0, "negative").otherwise("neutral"))
    return j.groupBy("label", sc.alias("scored")).agg(F.count(F.lit(1)).alias("statuses"))


def user_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of each author's profile with validity intervals."""
    from chirpflow.operators.sequences import profile_versions
    s = statuses(spark, data_dir).select(
        F.col("user.id_str").alias("user_id"), "created_at", "id_str", "collected_at",
        "user.screen_name", "user.location", "user.description")
    return profile_versions(s)


def bot_like_accounts(spark: SparkSession, data_dir: str, span_seconds: int = 600,
                      threshold: int = 20) -> DataFrame:
    """Authors with at least ``threshold`` distinct statuses inside some span."""
    from chirpflow.operators.sequences import bursts
    s = statuses(spark, data_dir).select(
        F.col("user.id_str").alias("user_id"), "id_str", "created_at")
    distinct = s.groupBy("user_id", "id_str").agg(F.min("created_at").alias("created_at"))
    b = bursts(distinct, span_seconds)
    return b.where(F.col("burst") >= threshold)


def upserted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the record table holds once every status has been merged: the
    latest tracked version of each id (batch equivalent)."""
    from chirpflow.operators.records import enrich
    from chirpflow.streaming.upsert import latest_records
    return latest_records(enrich(statuses(spark, data_dir), lexicon(spark, data_dir),
                                 keep=["collected_at"]))


def sentiment_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    r = upserted_records(spark, data_dir)
    hour = F.date_trunc("hour", F.to_timestamp("created_at", "yyyy-MM-dd HH:mm:ss"))
    return r.groupBy(hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("statuses"), F.avg("polarity").alias("avg_polarity"),
        F.avg("subjectivity").alias("avg_subjectivity"),
        F.count_if(F.col("polarity") > 0).alias("positive"),
        F.count_if(F.col("polarity") < 0).alias("negative"))


def sentiment_extremes_by_day(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    r = upserted_records(spark, data_dir).withColumn(
        "day", F.to_date(F.to_timestamp("created_at", "yyyy-MM-dd HH:mm:ss")))
    side = F.when(F.col("polarity") > 0, "positive").when(F.col("polarity") < 0, "negative")
    top = ranking.top_k_per_group(
        r.withColumn("side", side).where(F.col("side").isNotNull()), ["day", "side"],
        [F.abs("polarity").desc(), id_number("id_tweet").asc(), F.col("id_tweet")], k)
    return top.select("day", "side", "rank", "id_tweet", "polarity", "cleaned_tweet")


def hourly_keyword_alerts(spark: SparkSession, data_dir: str, multiple: float = 3.0) -> DataFrame:
    """Hours in which a keyword's statuses exceed ``multiple`` times its mean of the day before.

    The mean is over the 24 hours before, those without a match included.  Hours
    without a full day of the table behind them are not judged.
    """
    s = statuses(spark, data_dir).select("id_str", "created_at", "text")
    hour = F.date_trunc("hour", "created_at")
    counts = (_keyword_matches(s, tracked_keywords(spark, data_dir))
              .groupBy("keyword", hour.alias("hour_start"))
              .agg(F.count_distinct("id_str").alias("statuses"))
              .withColumn("_hour", F.unix_seconds("hour_start")))
    day_before = Window.partitionBy("keyword").orderBy("_hour").rangeBetween(-24 * 3600, -1)
    first = s.agg((F.unix_seconds(F.date_trunc("hour", F.min("created_at"))) + 24 * 3600)
                  .alias("_from"))  # one row
    mean = F.coalesce(F.sum("statuses").over(day_before), F.lit(0)) / 24
    return (counts.withColumn("trailing_mean", mean).join(F.broadcast(first), F.col("_hour") >= F.col("_from"))
            .where(F.col("statuses") > multiple * F.col("trailing_mean"))
            .select("keyword", "hour_start", "statuses", "trailing_mean"))
