"""Human sentiment labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def normalised_labels(annotations: DataFrame) -> DataFrame:
    return (annotations.select("id_str", F.lower(F.trim("label")).alias("label"))
            .where(F.col("label").isNotNull()))


def majority_labels(annotations: DataFrame) -> DataFrame:
    """Per id_str the majority of its trimmed, lower-cased labels; tied ids are dropped.

    Votes are counted per (id, label) first, so the per-id list holds at most
    one entry per distinct label.
    """
    votes = normalised_labels(annotations).groupBy("id_str", "label").agg(
        F.count(F.lit(1)).alias("n"))
    ranked = votes.groupBy("id_str").agg(
        F.sort_array(F.collect_list(F.struct("n", "label")), asc=False).alias("v"))
    clear = (F.size("v") == 1) | (F.col("v")[0]["n"] > F.col("v")[1]["n"])
    return ranked.where(clear).select("id_str", F.col("v")[0]["label"].alias("label"))
