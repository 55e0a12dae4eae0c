"""Spherical k-means clustering over full TF-IDF vectors.

Centroids have one dimension per vocabulary term, so they are stored as a distributed table with one
row per term and one column per cluster, rather than as vectors in a single process.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    bit_xor,
    broadcast,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ranksmith.errors import ConvergenceError
from ranksmith.functions.numbers import round_for_sorting
from ranksmith.operators.common.joins import join_group_aggregates, lookup_join
from ranksmith.operators.text.vectors import DocumentVectors
from ranksmith.runtime.scratch import (
    IterationCheckpoints,
    MaterializedTable,
    cached,
    measure,
)


def cluster_documents(
    vectors: DocumentVectors,
    k: int = 8,
    min_stable_fraction: float = 0.95,
    max_passes: int = 100,
) -> DataFrame:
    """Return ``(doc, cluster, similarity)`` for every document that has terms.

    Iteration stops once ``min_stable_fraction`` of the documents are nearest to their assigned centroid;
    ``similarity`` is the cosine similarity to that centroid. All ``k`` clusters are used if there are
    at least ``k`` distinct vectors. Initial centroids are selected by vector hash, so identical vectors
    share a cluster and the result is deterministic.
    """
    checkpoints = IterationCheckpoints()
    with cached(measure(vectors.entries.frame)) as entries:
        members, n_clusters = _seed(entries, k)
        if not n_clusters:
            return vectors.docs.named(
                members.frame.select("doc", "cluster", lit(1.0).alias("similarity"))
            )
        size_aggs = {
            f"size_{cluster}": count_if(col("nearest") == cluster)
            for cluster in range(n_clusters)
        }
        for iteration in range(max_passes):
            scored_df = _add_centroid_similarities(entries, members, n_clusters)
            state = checkpoints.save(
                scored_df,
                settled=count_if(col("nearest") == col("cluster")),
                **size_aggs,
            )
            if (
                iteration
                and state.totals["settled"] >= min_stable_fraction * state.rows
            ):
                similarity = col("cosines")[col("cluster")].alias("similarity")
                return vectors.docs.named(
                    state.frame.select("doc", "cluster", similarity)
                )
            reassigned_df = state.frame.withColumn("cluster", col("nearest"))
            for cluster, size_key in enumerate(size_aggs):
                if not state.totals[size_key]:
                    reassigned_df = _reseed(reassigned_df, cluster)
            members = state.like(reassigned_df.select("doc", "fingerprint", "cluster"))
    raise ConvergenceError(f"the clusters did not settle in {max_passes} passes")


def _seed(entries: MaterializedTable, k: int) -> tuple[MaterializedTable, int]:
    """Return the initial ``(doc, fingerprint, cluster)`` assignments and the number of clusters.

    Each cluster is seeded with one distinct vector. All other documents get cluster -1.
    """
    fingerprint = bit_xor(xxhash64("term", round_for_sorting("weight"))).alias(
        "fingerprint"
    )
    documents = measure(entries.frame.groupBy("doc").agg(fingerprint))
    seeds = [
        row.fingerprint
        for row in documents.frame.select("fingerprint")
        .distinct()
        .orderBy("fingerprint")
        .take(k)
    ]
    cluster = _array_index(lit(seeds).cast("array<bigint>"), col("fingerprint"))
    return documents.like(documents.frame.withColumn("cluster", cluster)), len(seeds)


def _add_centroid_similarities(
    entries: MaterializedTable, members: MaterializedTable, k: int
) -> DataFrame:
    """Add each document's ``cosines`` to all centroids and its ``nearest`` cluster. Ties keep the current cluster."""
    centroid_cols = [f"centre_{cluster}" for cluster in range(k)]
    weight_sums = (
        expr(f"sum(if(cluster = {cluster}, weight, 0)) AS {name}")
        for cluster, name in enumerate(centroid_cols)
    )
    centroids = measure(
        lookup_join(entries, members, "doc")
        .groupBy("term")
        .agg(count("*").alias("df"), *weight_sums),
        **{name: expr(f"sum({name} * {name})") for name in centroid_cols},
    )
    dot_products = array(*(expr(f"sum(weight * {name})") for name in centroid_cols))
    norms = lit([math.sqrt(centroids.totals[name]) for name in centroid_cols])
    rounded_cosines = transform("cosines", lambda cosine: round_for_sorting(cosine))
    max_cosine = array_max(rounded_cosines)
    current_cluster = col("cluster")
    nearest = when(
        get(rounded_cosines, current_cluster) == max_cosine, current_cluster
    ).otherwise(_array_index(rounded_cosines, max_cosine))
    return (
        join_group_aggregates(entries, centroids, "term", "df")
        .groupBy("doc")
        .agg(dot_products.alias("cosines"))
        .join(members.frame, "doc")
        .withColumn("cosines", zip_with("cosines", norms, lambda dot, norm: dot / norm))
        .withColumn("nearest", nearest)
    )


def _reseed(members: DataFrame, empty_cluster: int) -> DataFrame:
    """Reseed an empty cluster with the worst-fitting vector from clusters that have multiple distinct vectors."""
    cluster_stats_df = members.groupBy("cluster").agg(
        (F.min("fingerprint") < F.max("fingerprint")).alias("is_mixed")
    )
    worst_fit = (
        members.join(broadcast(cluster_stats_df.filter("is_mixed")), "cluster")
        .orderBy(round_for_sorting(array_max("cosines")), "fingerprint")
        .first()
    )
    is_worst_fit = col("fingerprint") == worst_fit.fingerprint
    return members.withColumn(
        "cluster", when(is_worst_fit, empty_cluster).otherwise(col("cluster"))
    )


def _array_index(values: Column, value: Column) -> Column:
    """Return the zero-based index of the first occurrence of ``value``, or -1 if it is absent."""
    return (array_position(values, value) - 1).cast("int")
