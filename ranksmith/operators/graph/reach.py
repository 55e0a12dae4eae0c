"""Estimate how many nodes can reach each node within a given number of hops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from ranksmith.operators.common.keys import SurrogateKeys
from ranksmith.operators.graph.links import LinkGraph, compute_link_degrees
from ranksmith.operators.graph.propagation import (
    fixed_shuffle_partitions,
    encode_edges,
    routes,
)
from ranksmith.runtime.scratch import checkpoint
from ranksmith.runtime.session import sketch_aggregation_threshold

# 2**11 registers give a standard error of 2.3% in at most 2 KB.
_HLL_PRECISION = 11
_SKETCHES_PER_TASK = 65_536


def estimate_reach(graph: LinkGraph, max_hops: int = 3) -> DataFrame:
    """Return ``(node, reach)``: the approximate number of nodes that reach each node within ``max_hops`` hops.

    The count includes the node itself. Exact sets would grow quadratically around a hub, so each node
    keeps a HyperLogLog sketch and merges in the sketches of its in-neighbors once per hop.
    """
    if max_hops < 1:
        raise ValueError("clicks must be at least 1")
    edges = graph.edges
    destination = col("to").alias("node")
    with fixed_shuffle_partitions(edges), sketch_aggregation_threshold(
        edges.frame.sparkSession, _SKETCHES_PER_TASK
    ):
        keys = SurrogateKeys.assign(
            compute_link_degrees(edges.frame).select("node"), "node"
        )
        state = keys.table.frame.select("node")
        with routes(
            encode_edges(edges, keys).view(lambda df: df.drop("n_links")), loops=state
        ) as links:
            for hop in range(max_hops):
                sketch = (
                    hll_union_agg("sketch")
                    if hop
                    else hll_sketch_agg(xxhash64("node"), _HLL_PRECISION)
                )
                state = (
                    links.send(state).groupBy(destination).agg(sketch.alias("sketch"))
                )
            return checkpoint(
                keys.named(
                    state.select("node", hll_sketch_estimate("sketch").alias("reach"))
                )
            )
