"""Iterative message passing along edges, without reshuffling the edges."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from ranksmith.operators.common.joins import HotKeys
from ranksmith.operators.common.keys import SurrogateKeys
from ranksmith.runtime.limits import choose_num_partitions
from ranksmith.runtime.scratch import MaterializedTable, checkpoint
from ranksmith.runtime.session import session_settings


def fixed_shuffle_partitions(edges: MaterializedTable) -> AbstractContextManager[None]:
    """Use the same partition count for all shuffles in the context, based on the size of ``edges``.

    Each iteration's aggregate is then co-partitioned with the cached edges, so an iteration costs one
    shuffle. Adaptive query execution would break that co-partitioning and has no benefit here: sizes are
    measured and hot keys are salted beforehand. Results must be materialized before the context exits.
    """
    spark = edges.frame.sparkSession
    return session_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": choose_num_partitions(spark, edges.rows),
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            # Lets identical iterations reuse the codegen cache.
            "spark.sql.codegen.useIdInClassName": False,
        },
    )


def encode_edges(links: MaterializedTable, keys: SurrogateKeys) -> MaterializedTable:
    """Convert ``(src, dst, n_links)`` to ``(node, to, n_links)``, replacing node names with surrogate keys."""
    return links.like(
        links.frame.select(
            keys.of("src").alias("node"), keys.of("dst").alias("to"), "n_links"
        )
    )


@dataclass(frozen=True)
class PartitionedEdges:
    """Cached edges, partitioned and sorted by source node. See :func:`routes`."""

    edges: DataFrame
    hot: HotKeys

    def send(self, values: DataFrame) -> DataFrame:
        """Inner join the edges with ``values`` on the source node."""
        return self.hot.join(self.edges, values)


@contextmanager
def routes(
    edges: MaterializedTable,
    payload: Sequence[Column | str] = (),
    loops: DataFrame | None = None,
    senders: DataFrame | None = None,
) -> Iterator[PartitionedEdges]:
    """Partition and cache edges ``(node, to, ...)`` with the ``payload`` columns.

    Must be used inside :func:`fixed_shuffle_partitions`. ``loops`` has the columns of ``edges`` except
    ``to``, and adds a self-loop for each of its nodes. ``senders`` has one row per node, and ``payload``
    may reference its columns.

    The edges of a hot source node are salted across several partitions. Hot destination nodes need no
    salting, because their messages are partially aggregated before the shuffle. Executors cache their
    partitions and reload any lost ones from a checkpoint.
    """
    hot_keys = HotKeys.find(edges, ["node"])
    all_edges = (
        edges.frame
        if loops is None
        else edges.frame.unionByName(loops.withColumn("to", col("node")))
    )
    salted = hot_keys.scatter(all_edges)
    partitioned = (
        salted.repartition(*hot_keys.join_keys)
        if senders is None
        else hot_keys.join(salted, senders)
    )
    cached_edges = checkpoint(
        partitioned.select(*hot_keys.join_keys, "to", *payload).sortWithinPartitions(
            *hot_keys.join_keys
        )
    ).persist()
    try:
        yield PartitionedEdges(cached_edges, hot_keys)
    finally:
        cached_edges.unpersist()
