"""The mention graph: who mentions whom, by case-folded account name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.functions.text import mentions
from chirpflow.operators.graph import connected_components, pagerank
from chirpflow.plans.reports import deduped


def mention_graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges): authors and mentioned accounts; a -> b once per pair, a != b."""
    s = deduped(spark, data_dir, ["text"], ["screen_name"]).select(
        F.lower(F.col("user.screen_name")).alias("src"), mentions("text").alias("m"))
    edges = (s.select("src", F.explode("m").alias("dst"))
             .where(F.col("src").isNotNull() & (F.col("src") != F.col("dst"))).distinct())
    nodes = (s.select(F.col("src").alias("node")).where(F.col("node").isNotNull())
             .unionByName(s.select(F.explode("m").alias("node"))).distinct())
    return nodes, edges


def mention_graph_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    nodes, edges = mention_graph(spark, data_dir)
    return pagerank(nodes, edges).select(F.col("node").alias("account"), "rank")


def mention_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    nodes, edges = mention_graph(spark, data_dir)
    comps = connected_components(nodes, edges)
    sizes = comps.groupBy("comp").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "comp").select(
        F.col("node").alias("account"), F.col("comp").alias("component"), "size")
