"""Weakly connected components of a link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from ranksmith.operators.common.connectivity import find_component_roots
from ranksmith.operators.common.joins import lookup_join
from ranksmith.operators.graph.links import LinkGraph


def connected_components(graph: LinkGraph) -> DataFrame:
    """Return ``(node, component, component_size)``, ignoring direction. ``component`` is its smallest node name."""
    edges = graph.links.view(
        lambda links: links.select("src", coalesce("dst", "src").alias("dst"))
    )
    assignments = find_component_roots(edges)
    components = assignments.frame.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return lookup_join(assignments, components, "leader").drop("leader")
