"""Connected components by iterative graph contraction."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, min_by, xxhash64

from ranksmith.operators.common.joins import lookup_join
from ranksmith.runtime.limits import choose_num_partitions
from ranksmith.runtime.scratch import IterationCheckpoints, MaterializedTable, measure
from ranksmith.runtime.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Maximum number of Arrow batches a task buffers at a time: two million edges at the default batch size.
_MAX_BUFFERED_BATCHES = 200


def find_component_roots(edges: MaterializedTable) -> MaterializedTable:
    """Return ``(node, leader)`` for every endpoint of ``(src, dst)``, where ``leader`` is its component's root.

    In each iteration, every task finds the components of its local edges, every node is assigned
    the lowest-hash root that any task connected it to, and the edges between roots form the next
    graph. Even a long chain at least halves on average, so few iterations are needed and only the
    first processes all the edges.
    """
    checkpoints = IterationCheckpoints()
    levels: list[MaterializedTable] = []
    while not levels or edges.rows:
        roots = _choose_roots(edges, seed=len(levels))
        levels.append(roots)
        edges = checkpoints.save(_contract_edges(edges, roots))

    assignments = levels.pop()
    while levels:
        assignments = _resolve_roots(levels.pop(), assignments)
    return assignments


def _choose_roots(edges: MaterializedTable, seed: int) -> MaterializedTable:
    """Return ``(node, leader)`` for every endpoint. Larger partitions let each task merge more nodes."""
    coalesced = edges.frame.coalesce(
        choose_num_partitions(edges.frame.sparkSession, edges.rows)
    )
    hashed = coalesced.withColumns(
        {f"{column}_draw": xxhash64(lit(seed), column) for column in ("src", "dst")}
    )
    node_type = dict(hashed.dtypes)["src"]
    candidates = hashed.mapInArrow(
        _find_local_roots, f"node {node_type}, leader {node_type}, draw bigint"
    )
    return measure(
        candidates.groupBy("node").agg(min_by("leader", "draw").alias("leader"))
    )


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-hash node connected to it within each bounded chunk of edges."""
    for chunk in batched(batches, _MAX_BUFFERED_BATCHES):
        endpoints = pa.concat_arrays(
            [batch[col] for col in ("src", "dst") for batch in chunk]
        ).dictionary_encode()
        hashes = np.empty(len(endpoints.dictionary), dtype=np.int64)
        hashes[endpoints.indices] = np.concatenate(
            [batch[col] for col in ("src_draw", "dst_draw") for batch in chunk]
        )
        hash_order = np.argsort(hashes)
        roots = _min_connected_index(
            np.argsort(hash_order)[endpoints.indices].reshape(2, -1), len(hashes)
        )
        nodes = endpoints.dictionary.take(hash_order)
        yield pa.record_batch(
            {
                "node": nodes,
                "leader": nodes.take(roots),
                "draw": hashes[hash_order][roots],
            }
        )


def _min_connected_index(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest index in each node's component. Each column of ``edges`` is a pair of node indices."""
    parent = np.arange(num_nodes)
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return parent


def _resolve_roots(
    assignments: MaterializedTable, next_level: MaterializedTable
) -> MaterializedTable:
    """Replace each root with its own root in ``next_level``, if it has one."""
    joined = lookup_join(
        assignments,
        next_level.renamed(node="leader", leader="higher"),
        "leader",
        "left",
    )
    return measure(joined.select("node", coalesce("higher", "leader").alias("leader")))


def _contract_edges(edges: MaterializedTable, roots: MaterializedTable) -> DataFrame:
    """Return the distinct edges between different roots."""
    with_src_root = lookup_join(
        edges, roots.renamed(node="src", leader="a"), "src"
    ).select("a", "dst")
    if not roots.fits_broadcast:
        with_src_root = measure(with_src_root)
    return (
        lookup_join(with_src_root, roots.renamed(node="dst", leader="b"), "dst")
        .filter(F.col("a") != F.col("b"))
        .select(least("a", "b").alias("src"), greatest("a", "b").alias("dst"))
        .distinct()
    )
