"""Node influence, measured by PageRank on the undirected graph."""

from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from techtide.operators.graph.network import OPPOSITE_NODE_TYPE, Network
from techtide.operators.joins import skew_aware_join
from techtide.sources.scratch import materialize, temporary_folder

_ITERATIONS_PER_CHECK = 2


def _update_rule(damping: float, relaxation_factor: float) -> list[Column]:
    """Build the aggregates for an over-relaxed update of a node's ``share`` (score per edge)."""
    target_share = (1 - damping + damping * F.sum("received")) / F.max("links")
    residual = target_share - F.max("share")
    return [
        F.max("links").alias("links"),
        (F.max("share") + relaxation_factor * residual).alias("share"),
        F.abs(residual).alias("error"),
    ]


def _run_iteration(
    edges: DataFrame, state: DataFrame, update_exprs: list[Column]
) -> DataFrame:
    """Alternately update accounts and repositories, each from the other side's latest shares."""
    sides = {kind: state.where(col("kind") == kind) for kind in OPPOSITE_NODE_TYPE}
    for kind, other_kind in _ITERATIONS_PER_CHECK * list(OPPOSITE_NODE_TYPE.items()):
        outgoing = sides[other_kind].selectExpr(
            f"node AS {other_kind}", "share AS received"
        )
        incoming = skew_aware_join(edges, outgoing, other_kind).selectExpr(
            f"{kind} AS node", "received"
        )
        inputs = incoming.unionByName(sides[kind], allowMissingColumns=True)
        sides[kind] = inputs.groupBy("node").agg(*update_exprs, lit(kind).alias("kind"))
    return DataFrame.unionByName(*sides.values())


def compute_pagerank(
    network: Network, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute each node's PageRank ``score`` to a relative error below ``tolerance``.

    A score is ``1 - damping`` plus ``damping`` times the sum of the neighbours' scores per edge.
    Scores average 1. Uses successive over-relaxation (SOR), whose optimal factor is known for a
    bipartite graph: at the default damping, each sweep multiplies the error by 0.31, compared with
    0.85 for power iteration.
    """
    relaxation_factor = 2 / (1 + sqrt(1 - damping**2))
    update_exprs = _update_rule(damping, relaxation_factor)
    # The error of any share is bounded by this factor times the last sweep's largest residual.
    error_factor = (relaxation_factor - 1 + damping * relaxation_factor) / (1 - damping)
    exceeds_tolerance = error_factor * F.max("error") > tolerance * F.min("share")

    mean_degree = lit(network.nodes.agg(avg("links")).first()[0])
    state = network.nodes.withColumn(
        "share", (1 - damping) / col("links") + damping / mean_degree
    )
    with temporary_folder(state.sparkSession, "influence") as scratch_dir:
        while True:
            state = materialize(
                _run_iteration(network.links, state, update_exprs), scratch_dir
            )
            if not state.agg(exceeds_tolerance).first()[0]:
                break
        score = (col("share") * col("links")).alias("score")
        scored = network.nodes.join(state.select("node", "share"), "node")
        return materialize(scored.select("kind", "node_name", "links", score))
