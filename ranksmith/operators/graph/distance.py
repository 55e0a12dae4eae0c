"""Shortest-path distances to a page, computed by breadth-first search over reversed links."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from heapq import heappop, heappush
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from ranksmith.operators.common.connectivity import find_component_roots
from ranksmith.operators.common.joins import lookup_join
from ranksmith.operators.common.keys import SurrogateKeys
from ranksmith.operators.graph.links import LinkGraph
from ranksmith.operators.graph.pointers import resolve_pointer_chains
from ranksmith.operators.graph.propagation import (
    fixed_shuffle_partitions,
    encode_edges,
    routes,
)
from ranksmith.runtime.limits import HOT_KEY_ROWS
from ranksmith.runtime.scratch import IterationCheckpoints, MaterializedTable, measure
from ranksmith.runtime.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_LEVELS_PER_BLOCK = 7

# A search still running after this many blocks is assumed to be traversing long chains.
_BLOCKS_BEFORE_SHORTCUTS = 3


def distance_to_most_linked(graph: LinkGraph) -> DataFrame:
    """Return ``(node, goal, distance)``, the shortest distance from each node to the most linked-to target.

    ``distance`` is null if there is no path. Ties between targets are broken by the smallest name.
    """
    goal_sort_key = when(col("in_links") > 0, struct(-col("in_links"), "name"))
    keys = SurrogateKeys.assign(
        graph.nodes().select("node", "in_links"),
        "node",
        goal=F.min(goal_sort_key)["name"],
    )
    goal = lit(keys.table.totals["goal"]).cast("string")
    goals = measure(keys.table.frame.filter(col("name") == goal).select("node"))
    distances = compute_distances_to(encode_edges(graph.edges, keys), goals)
    return keys.named(distances).select("node", goal.alias("goal"), "distance")


def compute_distances_to(
    edges: MaterializedTable, goals: MaterializedTable
) -> DataFrame:
    """Return ``(node, distance)`` for every node that can reach a ``node`` in ``goals`` via edges ``(node, to)``.

    The links of visited nodes are pruned after each block of BFS levels, so the long tail of the
    search runs on a small subgraph.
    """
    reversed_edges = edges.renamed(node="to", to="node").frame.filter(
        col("node") != col("to")
    )
    weighted_edges = edges.like(
        reversed_edges.select("node", "to", lit(1).cast("long").alias("length"))
    )
    distances = goals.view(
        lambda df: df.withColumns(
            {"distance": lit(0).cast("long"), "is_new": lit(True)}
        )
    )
    distance_dfs = [distances.frame]
    for block in range(_BLOCKS_BEFORE_SHORTCUTS + 1):
        weighted_edges = measure(
            lookup_join(weighted_edges, distances.renamed(node="to"), "to", "left_anti")
        )
        if block == _BLOCKS_BEFORE_SHORTCUTS:
            distance_dfs.append(
                _search_remaining_components(
                    weighted_edges, distances.view(lambda df: df.filter("is_new"))
                )
            )
            break
        distances = _propagate_distances(
            weighted_edges, distances.frame.filter("is_new"), to_the_end=False
        )
        distance_dfs.append(distances.frame)
        if not distances.totals["n_new"]:
            break
    return reduce(DataFrame.unionByName, distance_dfs).select(
        "node", col("distance").cast("int")
    )


def _search_remaining_components(
    edges: MaterializedTable, frontier: MaterializedTable
) -> DataFrame:
    """Compute distances in each connected component of the subgraph that a deep search has not yet visited.

    Each small component is searched completely within one task, regardless of depth. Larger
    components continue level by level after their chains are shortcut.
    """
    roots = find_component_roots(
        edges.view(lambda df: df.selectExpr("node AS src", "`to` AS dst"))
    )
    labelled_edges = measure(lookup_join(edges, roots, "node"))
    component_sizes = labelled_edges.frame.groupBy("leader").count()
    large_components = measure(
        component_sizes.filter(col("count") > HOT_KEY_ROWS.of(edges.frame.sparkSession))
    )
    local_edges = lookup_join(
        labelled_edges.like(
            lookup_join(labelled_edges, large_components, "leader", "left_anti")
        ),
        frontier,
        "node",
        "left",
    )
    schema = f"node {dict(local_edges.dtypes)['node']}, distance bigint"
    local_distances = (
        local_edges.repartition("leader")
        .sortWithinPartitions("leader")
        .mapInArrow(_run_local_dijkstra, schema)
    )
    distances = local_distances.withColumn("is_new", lit(False))
    if not large_components.rows:
        return distances
    remaining_edges = _shortcut_chains(
        labelled_edges.like(
            lookup_join(labelled_edges, large_components, "leader", "left_semi").drop(
                "leader"
            )
        )
    )
    return distances.unionByName(
        _propagate_distances(remaining_edges, frontier.frame, to_the_end=True).frame
    )


def _run_local_dijkstra(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run Dijkstra's algorithm on consecutive edges with the same ``leader``, from nodes with a known ``distance``."""
    for _, edges in groupby(
        (edge for batch in batches for edge in batch.to_pylist()), itemgetter("leader")
    ):
        adjacency = defaultdict(list)
        heap = []
        distances = {}
        for edge in edges:
            adjacency[edge["node"]].append((edge["length"], edge["to"]))
            if edge["distance"] is not None:
                heappush(heap, (edge["distance"] + edge["length"], edge["to"]))
        while heap:
            distance, node = heappop(heap)
            if node not in distances:
                distances[node] = distance
                for length, neighbor in adjacency[node]:
                    heappush(heap, (distance + length, neighbor))
        if distances:
            yield pa.record_batch(
                {"node": list(distances), "distance": list(distances.values())}
            )


def _propagate_distances(
    edges: MaterializedTable, frontier: DataFrame, to_the_end: bool
) -> MaterializedTable:
    """Propagate distances from ``frontier`` for one block, or until convergence if ``to_the_end`` is set.

    ``is_new`` marks the distances that improved in the last level; only those are propagated.
    """
    is_self_loop = col("length") == 0
    candidate_distance = col("distance") + col("length")
    is_new = ~F.min(candidate_distance).eqNullSafe(
        F.min(when(is_self_loop, candidate_distance))
    )
    should_send = is_self_loop | col("is_new")
    receiver = col("to").alias("node")
    aggregates = [F.min(candidate_distance).alias("distance"), is_new.alias("is_new")]
    self_loops = edges.frame.select(
        receiver, lit(0).cast("long").alias("length")
    ).distinct()
    with fixed_shuffle_partitions(edges), routes(
        edges, ["length"], self_loops
    ) as partitioned_edges:
        state, materialize = frontier, (
            IterationCheckpoints().save if to_the_end else measure
        )
        while True:
            for _ in range(_LEVELS_PER_BLOCK):
                state = (
                    partitioned_edges.send(state)
                    .filter(should_send)
                    .groupBy(receiver)
                    .agg(*aggregates)
                )
            distances = materialize(state, n_new=count_if("is_new"))
            if not (to_the_end and distances.totals["n_new"]):
                return distances
            state = distances.frame


def _shortcut_chains(edges: MaterializedTable) -> MaterializedTable:
    """Shortcut chains to reduce the search depth without changing any distance.

    A shortest path never returns to the previous node. So if a link leads to a page with only one
    other successor, as in a singly or doubly linked chain, it can point to the end of that chain
    instead, with the chain's length added. Links into a cycle with no exit are dropped.
    """
    source = col("to")
    min_successor = col("first")
    max_successor = col("last")
    successors = (
        edges.renamed(node="exit", to="node")
        .frame.groupBy("node")
        .agg(
            count("*").alias("n_exits"),
            F.min("exit").alias("first"),
            F.max("exit").alias("last"),
        )
    )
    next_node = when(min_successor == source, max_successor).when(
        (max_successor == source) | (max_successor == min_successor), min_successor
    )
    link = struct("to", "node")
    chain_edges = lookup_join(edges, successors.filter("n_exits <= 2"), "node").filter(
        next_node != source
    )
    next_link = struct(col("node").alias("to"), next_node.alias("node"))
    chain_ends = resolve_pointer_chains(
        chain_edges.select(link, next_link).toDF("node", "to")
    ).withColumnRenamed("node", "link")
    return measure(
        edges.frame.join(chain_ends, link == col("link"), "left")
        .filter(col("link").isNull() | col("end").isNotNull())
        .select(
            coalesce("end.node", "node").alias("node"),
            "to",
            (col("length") + coalesce("hops", lit(0))).alias("length"),
        )
    )
