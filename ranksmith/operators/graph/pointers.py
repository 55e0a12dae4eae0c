"""Pointer jumping over chains in which each node has a single successor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from ranksmith.operators.common.joins import lookup_join
from ranksmith.runtime.scratch import IterationCheckpoints


def resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """Resolve pointers ``(node, to)`` to ``(node, end, hops)``, where ``end`` is the chain's terminal node.

    ``end`` and ``hops`` are null if the chain leads into a cycle. Each iteration doubles the distance
    covered, so a chain of a million pointers takes twenty iterations.
    """
    is_open = col("is_open")
    checkpoints = IterationCheckpoints()
    initial_state = pointers.select(
        "node",
        col("to").alias("end"),
        lit(1).cast("long").alias("hops"),
        lit(True).alias("is_open"),
    )
    state = checkpoints.save(initial_state, n_open=count_if(is_open))
    previous_n_open = None
    # Each iteration resolves at least one open chain if any can terminate. The rest lead into cycles.
    while state.totals["n_open"] not in (0, previous_n_open):
        previous_n_open = state.totals["n_open"]
        successors = state.renamed(
            node="end", end="next_end", hops="next_hops", is_open="next_open"
        )
        extended = lookup_join(
            state.view(lambda chains: chains.filter(is_open)), successors, "end", "left"
        ).select(
            "node",
            coalesce("next_end", "end").alias("end"),
            (col("hops") + coalesce("next_hops", lit(0))).alias("hops"),
            coalesce("next_open", lit(False)).alias("is_open"),
        )
        state = checkpoints.save(
            extended.unionByName(state.frame.filter(~is_open)), n_open=count_if(is_open)
        )
    return state.frame.select(
        "node", *(when(~is_open, col(name)).alias(name) for name in ("end", "hops"))
    )
