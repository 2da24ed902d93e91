"""Graph algorithms on edge DataFrames: PageRank and connected components.

Both iterate with joins and partial aggregations (no collect of the graph).
Each round's state is reliably checkpointed, so the lineage stays one round
long and a lost executor costs at most one round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.session import ensure_context_checkpoint

def _keep(df: DataFrame, round_no: int) -> DataFrame:
    """Materialise a round's state in the shared checkpoint folder.

    Checkpointing every round keeps each round's plan one round long, and a
    lost executor costs at most one round of recomputation.
    """
    return df.checkpoint(eager=True)


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """PageRank with dangling mass spread evenly; ranks sum to 1.

    ``nodes`` has ``node``; ``edges`` has distinct ``src``, ``dst``.  Stops
    when the L1 change of a round is below ``tol``.
    """
    spark = nodes.sparkSession
    ensure_context_checkpoint(spark)
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    # The edge list is read every round: materialise it once.
    edges = _keep(edges.select("src", "dst"), 0)
    out_deg = edges.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("outdeg"))
    state = (nodes.join(out_deg, "node", "left")
             .select("node", F.coalesce("outdeg", F.lit(0)).alias("outdeg"),
                     F.lit(1.0 / n).alias("rank")))
    state = _keep(state, 0)
    dangling = state.where("outdeg = 0").agg(F.sum("rank")).first()[0] or 0.0
    for round_no in count(1):
        sends = state.where("outdeg > 0").select(
            F.col("node").alias("src"), (F.col("rank") / F.col("outdeg")).alias("share"))
        incoming = (edges.join(sends, "src").groupBy(F.col("dst").alias("node"))
                    .agg(F.sum("share").alias("inflow")))
        base = (1.0 - damping) / n + damping * dangling / n
        new = (state.join(incoming, "node", "left")
               .select("node", "outdeg", "rank",
                       (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0)))
                       .alias("new_rank")))
        new = _keep(new, round_no)
        stats = new.agg(F.sum(F.abs(F.col("new_rank") - F.col("rank"))).alias("delta"),
                        F.sum(F.when(F.col("outdeg") == 0, F.col("new_rank"))).alias("dangling")
                        ).first()
        state = new.select("node", "outdeg", F.col("new_rank").alias("rank"))
        dangling = stats["dangling"] or 0.0
        if stats["delta"] < tol:
            break
    return state.select("node", "rank")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Component of every node: the smallest node name in it (edges undirected).

    Min-label propagation with pointer jumping (a node adopts its label's
    label), which shortens long chains to a logarithmic number of rounds.
    """
    spark = nodes.sparkSession
    ensure_context_checkpoint(spark)
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    both = _keep(both, 0)
    labels = _keep(nodes.select("node", F.col("node").alias("comp")), 0)
    for round_no in count(1):
        offers = (both.join(labels.withColumnRenamed("node", "src"), "src")
                  .groupBy(F.col("dst").alias("node")).agg(F.min("comp").alias("offer")))
        step = (labels.join(offers, "node", "left")
                .select("node", "comp", F.least("comp", F.coalesce("offer", "comp")).alias("c1")))
        parent = labels.select(F.col("node").alias("c1"), F.col("comp").alias("c2"))
        jumped = (step.join(parent, "c1", "left")
                  .select("node", "comp", F.least("c1", F.coalesce("c2", "c1")).alias("new_comp")))
        jumped = _keep(jumped, round_no)
        changed = jumped.where(F.col("new_comp") != F.col("comp")).limit(1).count()
        labels = jumped.select("node", F.col("new_comp").alias("comp"))
        if changed == 0:
            break
    return labels
