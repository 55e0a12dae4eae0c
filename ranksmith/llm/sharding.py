"""Size-balanced sharding that co-locates linked documents, using balanced label propagation.

Linked documents start out evenly distributed. In each round, they propose a move to the shard that holds
most of their neighbours, and moves are approved as long as every shard stays within capacity. Unlinked
documents are assigned last, to balance the shard sizes.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    greatest,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from ranksmith.llm.frames import pack_row, store, unpack_row
from ranksmith.operators.common.joins import lookup_join
from ranksmith.operators.common.ordering import with_exclusive_running_total
from ranksmith.operators.common.small import create_small_dataframe
from ranksmith.runtime.limits import PARTITION_ROWS
from ranksmith.runtime.scratch import (
    IterationCheckpoints,
    MaterializedTable,
    clears_checkpoints,
)
from ranksmith.sources.output_folder import publishing

MAX_SHARDS = 1024

# Moves are approved in buckets (the ``lot`` column): about this many in total, and at least one per pair of shards.
_NUM_MOVE_BUCKETS = 2**14
_MIN_SLICE_BITS = 10


def build_group_edges(docs: DataFrame, group_col: str) -> DataFrame:
    """Return ``(src, dst)`` edges from each document to the smallest id in its ``group_col`` group.

    Each group forms a star rather than a clique. Rows with a null group are ignored.
    """
    members = docs.select(
        col("doc_id").alias("src"), col(group_col).alias("group")
    ).dropna()
    group_roots = members.groupBy("group").agg(
        F.min("src").alias("dst"), F.count("*").alias("n")
    )
    edges = lookup_join(members, store(group_roots.filter(col("n") > 1)), "group")
    return edges.filter(col("src") != col("dst")).select("src", "dst")


@clears_checkpoints
def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    shards: int,
    size: str = "size",
    slack: float = 0.02,
    rounds: int = 30,
) -> DataFrame:
    """Add each row's zero-based ``shard`` and its ``slot``, a dense zero-based position in the randomly ordered shard.

    ``links`` are undirected ``(src, dst)`` id pairs. A shard's total ``size`` exceeds the mean by at
    most the fraction ``slack`` or one document, whichever is larger, so a group that does not fit is
    split. Every round reduces the number of cross-shard links. Iteration stops when nothing moves, or
    after ``rounds`` rounds; the shards are balanced after each one.

    Whole rows are shuffled, so pass only the columns you need. A size that is null or below 1 is
    treated as 1. Every row gets its own slot, linked rows with the same id move together, and a null id
    has no links. Links to unknown ids, self-loops and duplicate links are ignored. Ties are broken by
    id hash. Existing columns with the output names are overwritten.
    """
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"the number of shards must be from 1 to {MAX_SHARDS}")
    weight = greatest(col(size).cast("long"), lit(1)).alias("size")
    rows = store(
        pack_row(docs, col("doc_id").alias("node"), weight), total=F.sum("size")
    )
    total_size = rows.totals["total"] or 0
    endpoints = links.select(
        *(col(name).cast(rows.frame.schema["node"].dataType) for name in ("src", "dst"))
    )
    symmetric_edges = endpoints.filter(col("src") != col("dst")).selectExpr(
        "stack(2, src, dst, dst, src) AS (node, other)"
    )
    edges = store(symmetric_edges.distinct())

    node_sizes = rows.frame.groupBy("node").agg(F.sum("size").alias("size"))
    linked_nodes = store(
        node_sizes.join(edges.frame.select("node").distinct(), "node"),
        total=F.sum("size"),
    )
    checkpoints = IterationCheckpoints()
    labels = store(
        _water_fill_shards(
            linked_nodes, linked_nodes.totals["total"] or 0, [0] * shards
        ),
        checkpoints.save,
    )
    loads = _compute_shard_loads(labels, [0] * shards)
    capacity = math.floor((1 + slack) * total_size / shards)
    for seed in range(rounds):
        moves = _propose_moves(edges, labels, [capacity - load for load in loads], seed)
        buckets = moves.frame.groupBy("shard", "to", "lot").agg(
            F.sum("size").alias("size"), F.sum("gain").alias("gain")
        )
        approved_buckets, loads = _approve_moves(buckets.collect(), loads, capacity)
        if not approved_buckets:
            break
        labels = store(_apply_moves(labels, moves, approved_buckets), checkpoints.save)

    assignments = _assign_unlinked_rows(
        rows, labels, loads, mean_size=total_size / max(1, rows.rows)
    )
    numbered = _with_shuffled_running_total(
        rows.like(assignments), lit(1), ["shard"], seed="slot"
    )
    return unpack_row(numbered, "shard", col("before").alias("slot"))


def write_shards(assignments: DataFrame, path: str, file_rows: int = 50_000) -> None:
    """Write the output of :func:`assign_shards` as Parquet, partitioned as ``shard=S/part=P``.

    Each part is one file of ``file_rows`` consecutive slots in order, so a loader can seek to any slot
    and no task has to write a whole shard. The output is published atomically, and empty input produces
    no files. An existing ``part`` column is overwritten.
    """
    if file_rows < 1:
        raise ValueError("a file must hold at least one row")
    parts = assignments.withColumn("part", floor(col("slot") / file_rows)).repartition(
        "shard", "part"
    )
    with publishing(assignments.sparkSession, path) as staging:
        parts.sortWithinPartitions("shard", "part", "slot").write.parquet(
            str(staging), "append", ["shard", "part"]
        )


def _propose_moves(
    edges: MaterializedTable,
    labels: MaterializedTable,
    free_capacity: Sequence[int],
    seed: int,
) -> MaterializedTable:
    """Return ``(node, size, shard, to, gain, lot)`` moves that each save ``gain`` cut edges, whichever others are applied."""
    target_free_capacity = lit(list(free_capacity))[col("to")]
    fits = col("size") <= target_free_capacity
    is_other_shard = col("to") != col("shard")
    neighbours = labels.view(
        lambda df: df.select(col("node").alias("other"), col("shard").alias("to"))
    )
    neighbour_counts = (
        lookup_join(edges, neighbours, "other")
        .groupBy("node", "to")
        .agg(F.count("*").alias("n"))
    )
    counts_by_node = neighbour_counts.join(labels.frame, "node").groupBy(
        "node", "size", "shard"
    )
    best_targets = counts_by_node.agg(
        F.max(
            when(
                is_other_shard,
                struct("n", fits, xxhash64(lit(seed), "node", "to"), "to"),
            )
        ).alias("best"),
        F.sum(when(is_other_shard, 0).otherwise(col("n"))).alias("at_home"),
        F.sum("n").alias("degree"),
    )
    gains = best_targets.withColumns(
        {"to": col("best.to"), "gain": col("best.n") - col("at_home")}
    )
    priority = struct(
        fits.alias("fits"), "degree", xxhash64(lit(seed), "node").alias("draw")
    ).alias("priority")
    proposals = store(
        gains.filter(col("gain") > 0).select(
            "node", "size", "shard", "to", "gain", priority
        )
    )

    # Simultaneous moves by neighbours can cancel each other's gain, so defer the lower-priority one.
    neighbour_proposals = proposals.view(
        lambda df: df.selectExpr(
            "node AS other", "struct(shard, `to`, priority) AS rival"
        )
    )
    is_conflict = (col("rival.shard") == col("to")) | (col("rival.to") == col("shard"))
    proposal_pairs = lookup_join(
        edges.like(lookup_join(edges, proposals, "node")), neighbour_proposals, "other"
    )
    deferred_nodes = (
        proposal_pairs.filter(is_conflict & (col("rival.priority") > col("priority")))
        .select("node")
        .distinct()
    )
    bucket = pmod(
        col("priority.draw"), lit(max(1, _NUM_MOVE_BUCKETS // len(free_capacity) ** 2))
    ).cast("int")
    return store(
        proposals.frame.join(deferred_nodes, "node", "left_anti")
        .withColumn("lot", bucket)
        .drop("priority")
    )


def _approve_moves(
    buckets: list[Row], loads: Sequence[int], capacity: int
) -> tuple[list[Row], list[int]]:
    """Return the approved move buckets and the resulting shard loads.

    All buckets start out approved, so that full shards can swap nodes. A shard that ends up over capacity
    then rejects the buckets with the lowest gain per unit of size, which may in turn overload their source shards.
    """
    incoming = defaultdict(list)
    new_loads = list(loads)
    for bucket in sorted(
        buckets,
        key=lambda bucket: (
            -bucket["gain"] / bucket["size"],
            bucket["shard"],
            bucket["lot"],
        ),
    ):
        incoming[bucket["to"]].append(bucket)
        new_loads[bucket["shard"]] -= bucket["size"]
        new_loads[bucket["to"]] += bucket["size"]
    shards_to_check = list(range(len(loads)))
    while shards_to_check:
        shard = shards_to_check.pop()
        while new_loads[shard] > max(capacity, loads[shard]):
            bucket = incoming[shard].pop()
            new_loads[shard] -= bucket["size"]
            new_loads[bucket["shard"]] += bucket["size"]
            shards_to_check.append(bucket["shard"])
    return [
        bucket for shard_buckets in incoming.values() for bucket in shard_buckets
    ], new_loads


def _apply_moves(
    labels: MaterializedTable, moves: MaterializedTable, approved_buckets: list[Row]
) -> DataFrame:
    bucket_keys = create_small_dataframe(
        labels.frame.sparkSession,
        (bucket[:3] for bucket in approved_buckets),
        "shard int, `to` int, lot int",
    )
    approved_moves = moves.frame.join(
        broadcast(bucket_keys), bucket_keys.columns, "left_semi"
    ).select("node", "to")
    labels_with_moves = lookup_join(labels, moves.like(approved_moves), "node", "left")
    return labels_with_moves.select(
        "node", "size", coalesce("to", "shard").alias("shard")
    )


def _assign_unlinked_rows(
    rows: MaterializedTable,
    labels: MaterializedTable,
    loads: Sequence[int],
    mean_size: float,
) -> DataFrame:
    """Return all rows with a ``shard``. Small unlinked rows are assigned last to offset skew left by the large ones."""
    is_unlinked = col("shard").isNull()
    is_large = col("size") > mean_size
    labelled = store(
        lookup_join(rows, labels.view(lambda df: df.drop("size")), "node", "left"),
        large=F.sum(when(is_unlinked & is_large, col("size"))),
        small=F.sum(when(is_unlinked & ~is_large, col("size"))),
    )
    unlinked = labelled.frame.filter(is_unlinked)
    large_rows = store(
        _water_fill_shards(
            rows.like(unlinked.filter(is_large)), labelled.totals["large"] or 0, loads
        )
    )
    small_rows = store(
        _water_fill_shards(
            rows.like(unlinked.filter(~is_large)),
            labelled.totals["small"] or 0,
            _compute_shard_loads(large_rows, loads),
        )
    )
    return (
        labelled.frame.filter(~is_unlinked)
        .unionByName(large_rows.frame)
        .unionByName(small_rows.frame)
    )


def _water_fill_shards(
    rows: MaterializedTable, total_size: int, loads: Sequence[int]
) -> DataFrame:
    """Assign a ``shard`` to ``rows``, whose sizes sum to ``total_size``, raising the lowest ``loads`` to a common level."""
    target_load = min(
        (total_size + cumulative_load) / count
        for count, cumulative_load in enumerate(accumulate(sorted(loads)), 1)
    )
    boundaries = list(accumulate(max(0.0, target_load - load) for load in loads))[:-1]
    midpoint = col("before") + col("size") / 2
    shard = F.size(
        F.filter(
            lit(boundaries).cast("array<double>"), lambda boundary: boundary <= midpoint
        )
    )
    return (
        _with_shuffled_running_total(rows, col("size"), [], seed="pour")
        .withColumn("shard", shard)
        .drop("before")
    )


def _with_shuffled_running_total(
    rows: MaterializedTable, value: Column, group_cols: Sequence[str], seed: str
) -> DataFrame:
    """Add ``before``, the exclusive running total of ``value`` in pseudorandom order, computed in bounded-size slices."""
    slice_bits = max(
        _MIN_SLICE_BITS,
        (rows.rows // PARTITION_ROWS.of(rows.frame.sparkSession)).bit_length(),
    )
    hashed_rows = rows.frame.withColumn("draw", xxhash64(lit(seed), "node", "size"))
    return with_exclusive_running_total(
        hashed_rows,
        "before",
        value,
        group_cols,
        ["draw"],
        shiftright("draw", 64 - slice_bits),
    ).drop("draw")


def _compute_shard_loads(
    assignments: MaterializedTable, base_loads: Sequence[int]
) -> list[int]:
    added_loads = dict(assignments.frame.groupBy("shard").agg(F.sum("size")).collect())
    return [load + added_loads.get(shard, 0) for shard, load in enumerate(base_loads)]
