"""Accounts that repeatedly post the same texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chirpflow.operators.graph import connected_components
from chirpflow.session import new_run_dir


def linked_pairs(placed: DataFrame, min_texts: int) -> DataFrame:
    """Pairs (src, dst) of accounts that both posted at least ``min_texts`` equal texts.

    ``placed`` has each account's texts with their ``place``, the most common first, in one order
    for all accounts.  Shared texts are counted as pairs are found, except for the first
    ``min_texts - 1`` of either account.  Those few are looked up only for pairs that need them, so
    no pair meets all texts of a busy account.
    """
    own, other = (placed.select(F.col("user_id").alias(name), "text", "place") for name in ("src", "dst"))
    telling = F.col("place") >= min_texts
    counted = own.where(telling).drop("place").join(other.where(telling).drop("place"), "text").where(
        "src < dst").groupBy("src", "dst").agg(F.count("*").alias("n"))
    unsure = counted.where(F.col("n") < min_texts)
    # A text among the first of both is looked up from one side only.
    first = unsure.join(own.where(~telling).drop("place"), "src").join(other.drop("place"), ["dst", "text"])
    second = unsure.join(other.where(~telling).drop("place"), "dst").join(
        own.where(telling).drop("place"), ["src", "text"])
    looked_up = first.unionByName(second).select("src", "dst", F.lit(1).cast("long").alias("n"))
    return counted.unionByName(looked_up).groupBy("src", "dst").agg(F.sum("n").alias("n")).where(
        F.col("n") >= min_texts).select("src", "dst")


def coordinated_accounts(posts: DataFrame, min_texts: int = 2) -> DataFrame:
    """Groups of accounts linked by posting at least ``min_texts`` equal texts.

    ``posts`` has ``user_id`` and ``text``.  Returns, for each account with a link, the smallest
    id of its group, the accounts in it, and how many it is linked to itself.

    A text that very many accounts post says little by itself.  Accounts with the same shared
    texts are compared as one.  Two others can only share enough texts if they share one that is not
    among the ``min_texts - 1`` most common of either, so the texts that everybody posts lead to
    no comparison.
    """
    spark = posts.sparkSession
    folder = new_run_dir(spark, "campaigns")
    # Spread by text once: what follows needs no other order.
    posted = posts.where("user_id is not null").select(
        "user_id", F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("text")).repartition("text").distinct()
    usage = posted.groupBy("text").agg(F.count("*").alias("authors")).where("authors > 1")
    posted.join(usage, "text").write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")

    # Two sums of hashes and a count tell sets of texts apart.
    accounts = shared.groupBy("user_id").agg(
        F.count("*").alias("texts"), F.sum(F.xxhash64("text").cast("decimal(38,0)")).alias("sum1"),
        F.sum(F.xxhash64(F.reverse("text")).cast("decimal(38,0)")).alias("sum2")).where(
            F.col("texts") >= min_texts)
    same = ["texts", "sum1", "sum2"]
    sets = accounts.groupBy(*same).agg(F.min("user_id").alias("node"), F.count("*").alias("size"))
    accounts.join(sets, same).select("user_id", "node", "size").write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    nodes = members.select("node", "size").distinct()

    texts = shared.join(nodes.select(F.col("node").alias("user_id")), "user_id", "left_semi")
    most_common = Window.partitionBy("user_id").orderBy(F.desc("authors"), F.desc("text"))
    placed = texts.withColumn("place", F.row_number().over(most_common)).select("user_id", "text", "place")
    linked_pairs(placed, min_texts).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    others = both.join(nodes.withColumnRenamed("node", "dst"), "dst").groupBy(
        F.col("src").alias("node")).agg(F.sum("size").alias("others"))
    linked = members.join(others, "node", "left").withColumn(
        "linked", F.col("size") - 1 + F.coalesce("others", F.lit(0))).where("linked > 0")
    groups = connected_components(nodes.select("node"), links).withColumnRenamed("comp", "group_id")
    sizes = nodes.join(groups, "node").groupBy("group_id").agg(F.sum("size").alias("accounts"))
    return linked.join(groups, "node").join(sizes, "group_id").select(
        "user_id", "group_id", "accounts", "linked")
