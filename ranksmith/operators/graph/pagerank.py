"""PageRank and its variants.

In the standard form, every page starts at ``1 / N`` and each iteration sets a node's rank to
``(1 - d) + d * (sum of in-link contributions)``. Ranks are not probabilities: the rank of a dangling
node is not redistributed. The nodes are the link sources and targets, so isolated pages get no rank.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, col, count_if, lit, size, when

from ranksmith.errors import ConvergenceError
from ranksmith.functions.text import LIST_SEPARATOR
from ranksmith.operators.common.joins import lookup_join
from ranksmith.operators.common.keys import SurrogateKeys
from ranksmith.operators.common.ordering import concat_in_order, global_top_k
from ranksmith.operators.common.small import create_small_dataframe
from ranksmith.operators.graph.links import (
    LinkGraph,
    compute_link_degrees,
    with_targets,
)
from ranksmith.operators.graph.propagation import (
    PartitionedEdges,
    fixed_shuffle_partitions,
    encode_edges,
    routes,
)
from ranksmith.runtime.scratch import (
    IterationCheckpoints,
    MaterializedTable,
    checkpoint,
    measure,
)

# The fraction of a page's rank that is propagated along its links, and the default iteration count.
DAMPING_FACTOR = 0.85
DEFAULT_ITERATIONS = 10

# Limits how many iterations must be recomputed after an executor failure.
_CHECKPOINT_INTERVAL = 6

# Ranks are compared, and extrapolated once, over a block of iterations whose length is divisible by the
# cycle lengths 1, 2, 3 and 6 (Haveliwala et al., "Computing PageRank using power extrapolation", 2003).
_CONVERGENCE_BLOCK_STEPS = 6
_EXTRAPOLATION_BLOCK_STEPS = 3


def base_rank(damping: float = DAMPING_FACTOR) -> float:
    """Return the rank of a node with no in-links."""
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    return round(1 - damping, 15)


class PageRankGraph:
    """A graph prepared for iterating on ranks ``(node, page_rank)`` by surrogate key. See :func:`rank_flow`."""

    def __init__(self, keys: SurrogateKeys, links: PartitionedEdges, damping: float):
        self.keys = keys
        self.base = base_rank(damping)
        self._links = links
        self._receiver = col("to").alias("node")
        self._rank = F.sum(
            damping * col("share") * col("page_rank") + self.base * col("jump")
        ).alias("page_rank")

    def start(self, rank: Column) -> DataFrame:
        """Initialize the ranks of all nodes from an expression over the node table's columns."""
        return self.keys.table.frame.select(
            "node", rank.cast("double").alias("page_rank")
        )

    def resume(self, ranks_by_name: DataFrame) -> DataFrame:
        """Initialize the ranks of all nodes from previous ranks, defaulting to the base rank."""
        previous_ranks = self.keys.table.frame.join(
            ranks_by_name.withColumnRenamed("node", "name"), "name", "left"
        )
        return previous_ranks.select(
            "node", coalesce("page_rank", lit(self.base)).alias("page_rank")
        )

    def step(self, ranks: DataFrame, keep_earlier: bool = False) -> DataFrame:
        """Apply one iteration lazily. ``keep_earlier`` adds each node's previous rank as ``earlier``."""
        aggregations = [self._rank]
        if keep_earlier:
            aggregations.append(
                F.max(when(col("node") == col("to"), col("page_rank"))).alias("earlier")
            )
        return self._links.send(ranks).groupBy(self._receiver).agg(*aggregations)

    def steps(self, ranks: DataFrame, count: int) -> DataFrame:
        """Apply ``count`` iterations with periodic checkpoints. Those after the last checkpoint stay lazy."""
        for iteration in range(count):
            if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
                ranks = checkpoint(ranks)
            ranks = self.step(ranks)
        return ranks

    def finish(self, ranks: DataFrame, *attributes: str) -> DataFrame:
        """Map keys back to node names, add the given node table columns, and checkpoint the result."""
        return checkpoint(self.keys.named(ranks, *attributes))


@contextmanager
def rank_flow(
    edges: MaterializedTable,
    nodes: DataFrame | None = None,
    damping: float = DAMPING_FACTOR,
    takes_jumps: Column | None = None,
) -> Iterator[PageRankGraph]:
    """Prepare ``edges`` ``(src, dst, n_links)`` for iteration. Materialize results before exiting the context.

    ``nodes`` must have the columns ``node`` and ``out_links``, and defaults to the edge endpoints.
    ``takes_jumps`` selects the teleport set, the nodes that receive the base rank. It defaults to all nodes.
    """
    nodes = (
        compute_link_degrees(edges.frame).select("node", "out_links")
        if nodes is None
        else nodes
    )
    takes_jumps = lit(True) if takes_jumps is None else takes_jumps
    # A zero-weight self-loop on each node carries its teleport term and keeps it in every aggregation.
    is_synthetic_loop = col("n_links") == 0
    payload = [
        when(is_synthetic_loop, 0.0)
        .otherwise(col("n_links") / col("out_links"))
        .alias("share"),
        (is_synthetic_loop & takes_jumps).cast("double").alias("jump"),
    ]
    with fixed_shuffle_partitions(edges):
        keys = SurrogateKeys.assign(nodes, "node", n_jumps=count_if(takes_jumps))
        self_loops = keys.table.frame.select(
            "node", lit(0).cast("long").alias("n_links")
        )
        with routes(
            encode_edges(edges, keys), payload, self_loops, senders=keys.table.frame
        ) as links:
            yield PageRankGraph(keys, links, damping)


def initial_rank_expr(n_pages: int) -> Column:
    """Return ``1 / N``. This is safe for nodes without a page too, as they have no out-links to propagate it."""
    return lit(1 / max(n_pages, 1))


def initialize_ranks(pages: DataFrame) -> DataFrame:
    """Return ``(node, page_rank, out_degree, links)``: each page's initial rank and its links in dump order."""
    lines = measure(
        with_targets(pages).select("title", "file_name", "line_no", "targets")
    )
    n_links = size("targets").cast("long")
    joined_targets = when(n_links > 0, array_join("targets", LIST_SEPARATOR))
    merged = concat_in_order(
        lines,
        "title",
        ["file_name", "line_no"],
        joined_targets,
        n_links,
        LIST_SEPARATOR,
    ).rows()
    return merged.select(
        "title", initial_rank_expr(lines.rows), "total", "joined"
    ).toDF("node", "page_rank", "out_degree", "links")


def compute_pagerank(
    graph: LinkGraph, steps: int = DEFAULT_ITERATIONS, damping: float = DAMPING_FACTOR
) -> DataFrame:
    """Return ``(node, page_rank)`` after exactly ``steps`` iterations."""
    with rank_flow(graph.edges, damping=damping) as rank_graph:
        return rank_graph.finish(
            rank_graph.steps(rank_graph.start(initial_rank_expr(graph.n_pages)), steps)
        )


def refreshed_pagerank(
    edges: MaterializedTable,
    ranks: DataFrame,
    steps: int = DEFAULT_ITERATIONS,
    damping: float = DAMPING_FACTOR,
) -> DataFrame:
    """Recompute ranks for an updated graph, warm-starting from ``ranks``. New nodes start at the base rank."""
    with rank_flow(edges, damping=damping) as rank_graph:
        return rank_graph.finish(rank_graph.steps(rank_graph.resume(ranks), steps))


def compute_rank_contributions(
    graph: LinkGraph, steps: int = DEFAULT_ITERATIONS, damping: float = DAMPING_FACTOR
) -> DataFrame:
    """Return ``(src, dst, n_links, contribution)``: the rank sent along each edge in the final iteration."""
    with rank_flow(graph.edges, damping=damping) as rank_graph:
        ranks = rank_graph.keys.named(
            rank_graph.steps(
                rank_graph.start(initial_rank_expr(graph.n_pages)), steps - 1
            ),
            "out_links",
        )
        sources = measure(
            ranks.filter(col("out_links") > 0).withColumnRenamed("node", "src")
        )
    contribution = col("n_links") * col("page_rank") / col("out_links")
    return lookup_join(graph.edges, sources, "src").select(
        "src", "dst", "n_links", contribution.alias("contribution")
    )


def get_top_pages(graph: LinkGraph, ranks: DataFrame, k: int = 100) -> DataFrame:
    """Return ``(place, node, page_rank, has_page)`` for the top ``k`` nodes by rank, breaking ties by name."""
    top_nodes = measure(global_top_k(ranks, "page_rank", "node", k))
    titles = graph.links.view(lambda links: links.select(col("src").alias("node")))
    nodes_with_page = (
        lookup_join(titles, top_nodes, "node", "left_semi")
        .distinct()
        .withColumn("has_page", lit(True))
    )
    return (
        top_nodes.frame.join(nodes_with_page, "node", "left")
        .fillna(False)
        .select("place", "node", "page_rank", "has_page")
    )


def compute_iteration_metrics(
    graph: LinkGraph, steps: int = DEFAULT_ITERATIONS, damping: float = DAMPING_FACTOR
) -> DataFrame:
    """Return ``(step_no, total_rank, max_rank, total_change, dead_end_rank)`` over all nodes per iteration."""
    rank = col("page_rank")
    metrics = {
        "total_rank": F.sum(rank),
        "max_rank": F.max(rank),
        "total_change": F.sum(F.abs(rank - col("earlier"))),
        "dead_end_rank": F.sum(when(col("out_links") == 0, rank).otherwise(0.0)),
    }
    linked_nodes = (
        graph.nodes()
        .filter(col("out_links") + col("in_links") > 0)
        .select("node", "out_links", "has_page")
    )
    history = []
    with rank_flow(graph.edges, linked_nodes, damping) as rank_graph:
        ranks = rank_graph.start(
            when(col("has_page"), initial_rank_expr(graph.n_pages)).otherwise(0.0)
        )
        out_degrees = rank_graph.keys.table.frame.select("node", "out_links")
        for step_no in range(1, steps + 1) if rank_graph.keys.table.rows else ():
            updated = measure(
                rank_graph.step(ranks, keep_earlier=True).join(out_degrees, "node"),
                **metrics,
            )
            history.append((step_no, *(updated.totals[name] for name in metrics)))
            ranks = updated.frame.select("node", "page_rank")
    return create_small_dataframe(
        linked_nodes.sparkSession,
        history,
        ", ".join(["step_no int", *(f"{name} double" for name in metrics)]),
    )


def compute_converged_pagerank(
    graph: LinkGraph,
    tolerance: float = 0.001,
    max_steps: int = 300,
    damping: float = DAMPING_FACTOR,
) -> DataFrame:
    """Return ``(node, page_rank)`` with each rank's relative error guaranteed to be within ``tolerance``.

    The stopping criterion uses a baseline (the ``yardstick`` column): the ranks after one block of
    iterations starting from zero. The limit is the baseline plus everything that later blocks
    propagate from it. Likewise, the error of any ranks is their change over the next block plus
    everything propagated from that change. So once no node changes by more than ``tolerance`` times
    its baseline, no error exceeds ``tolerance`` times the limit.
    """
    rank = col("page_rank")
    previous_rank = col("earlier")
    max_relative_change = F.max(F.abs(rank - previous_rank) / col("yardstick"))

    def extrapolate_rank(steps: int) -> Column:
        """Extrapolate to the limit of closed cycles, which converge slowest, at rate ``damping`` per iteration."""
        return previous_rank + (rank - previous_rank) / (1 - damping**steps)

    checkpoints = IterationCheckpoints()
    with rank_flow(graph.edges, damping=damping) as rank_graph:
        first_block = rank_graph.step(
            rank_graph.steps(
                rank_graph.start(lit(rank_graph.base)), _CONVERGENCE_BLOCK_STEPS - 1
            ),
            keep_earlier=True,
        )
        state = checkpoint(
            first_block.select(
                "node",
                previous_rank.alias("yardstick"),
                extrapolate_rank(1).alias("page_rank"),
            )
        )
        for block in range(2, max_steps // _CONVERGENCE_BLOCK_STEPS + 1):
            new_ranks = rank_graph.steps(
                state.drop("yardstick"), _CONVERGENCE_BLOCK_STEPS
            )
            updated = checkpoints.save(
                state.withColumnRenamed("page_rank", "earlier").join(new_ranks, "node"),
                change=max_relative_change,
            )
            if (updated.totals["change"] or 0) <= tolerance:
                return rank_graph.finish(updated.frame.select("node", "page_rank"))
            next_rank = (
                extrapolate_rank(_CONVERGENCE_BLOCK_STEPS)
                if block == _EXTRAPOLATION_BLOCK_STEPS
                else rank
            )
            state = updated.frame.select(
                "node", "yardstick", next_rank.alias("page_rank")
            )
    raise ConvergenceError(
        f"the ranks did not come within {tolerance:g} of their limit in {max_steps} steps"
    )


def compute_normalized_pagerank(
    graph: LinkGraph, steps: int = DEFAULT_ITERATIONS, damping: float = DAMPING_FACTOR
) -> DataFrame:
    """Return ranks that sum to 1 over all titles and targets, redistributing dangling nodes' rank uniformly."""
    with rank_flow(
        graph.edges, graph.nodes().select("node", "out_links"), damping, lit(False)
    ) as rank_graph:
        n_nodes = max(rank_graph.keys.table.rows, 1)
        ranks = rank_graph.start(lit(1 / n_nodes))
        for _ in range(steps):
            # Redistribute the rank lost to damping and dangling nodes equally across all nodes.
            propagated = measure(rank_graph.step(ranks), total=F.sum("page_rank"))
            uniform_share = (1 - (propagated.totals["total"] or 0)) / n_nodes
            ranks = propagated.frame.withColumn(
                "page_rank", col("page_rank") + uniform_share
            )
        return rank_graph.finish(ranks)


def compute_personalized_pagerank(
    graph: LinkGraph,
    seeds: DataFrame,
    steps: int = DEFAULT_ITERATIONS,
    damping: float = DAMPING_FACTOR,
) -> DataFrame:
    """Return ``(node, is_chosen, page_rank)``, teleporting only to ``seeds``, whose ``node`` values must be distinct."""
    seed_flags = seeds.select("node", lit(True).alias("is_chosen"))
    nodes = (
        graph.nodes()
        .select("node", "out_links")
        .join(seed_flags, "node", "left")
        .fillna(False)
    )
    with rank_flow(graph.edges, nodes, damping, col("is_chosen")) as rank_graph:
        ranks = rank_graph.finish(
            rank_graph.steps(rank_graph.start(col("is_chosen")), steps), "is_chosen"
        )
    # The iteration is linear, so the ranks can be normalized to a total teleport weight of 1 at the end.
    return ranks.withColumn(
        "page_rank", col("page_rank") / max(rank_graph.keys.table.totals["n_jumps"], 1)
    )
