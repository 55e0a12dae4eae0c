"""HITS hub and authority scores."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ranksmith.operators.common.keys import SurrogateKeys
from ranksmith.operators.graph.links import LinkGraph, compute_link_degrees
from ranksmith.operators.graph.propagation import (
    PartitionedEdges,
    fixed_shuffle_partitions,
    encode_edges,
    routes,
)
from ranksmith.runtime.scratch import checkpoint, measure

_ITERATIONS_PER_CHECKPOINT = 4


def compute_hits(graph: LinkGraph, iterations: int = 10) -> DataFrame:
    """Return ``(node, hub, authority)`` for every link endpoint, with each score column normalized to sum to 1.

    A node's authority score sums the hub scores of the nodes linking to it, and its hub score sums
    the authority scores of the nodes it links to. Both updates are linear, so scores are normalized
    only when they are materialized, not at every iteration.
    """
    edges = graph.edges
    receiver = col("to").alias("node")
    # Scale by a constant to prevent overflow between checkpoints.
    score_sum = (
        F.sum(col("n_links") * col("score")) / math.sqrt(max(edges.rows, 1))
    ).alias("score")

    def propagate(partitioned_edges: PartitionedEdges, scores: DataFrame) -> DataFrame:
        return partitioned_edges.send(scores).groupBy(receiver).agg(score_sum)

    def normalize(scores: DataFrame) -> DataFrame:
        materialized = measure(scores, total=F.sum("score"))
        return materialized.frame.withColumn(
            "score", col("score") / (materialized.totals["total"] or 1.0)
        )

    with fixed_shuffle_partitions(edges):
        keys = SurrogateKeys.assign(
            compute_link_degrees(edges.frame).select("node"), "node"
        )
        encoded_edges = encode_edges(edges, keys)
        reversed_edges = encoded_edges.renamed(node="to", to="node")
        with routes(encoded_edges, ["n_links"]) as forward, routes(
            reversed_edges, ["n_links"]
        ) as backward:
            authorities = propagate(
                forward, keys.table.frame.select("node", lit(1.0).alias("score"))
            )
            for iteration in range(1, iterations):
                if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
                    authorities = normalize(authorities)
                authorities = propagate(forward, propagate(backward, authorities))
            authorities = normalize(authorities)
            hubs = normalize(propagate(backward, authorities))
        scores = hubs.toDF("node", "hub").join(
            authorities.toDF("node", "authority"), "node", "full"
        )
        return checkpoint(keys.named(scores).fillna(0.0))
