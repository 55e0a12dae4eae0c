"""Repeated multiplication of the TF-IDF matrix by dense vectors, without reshuffling the matrix.

Most entries belong to a few common terms, while most terms are rare. Common-term entries are
partitioned by document, so only those terms' vectors are broadcast. Rare-term entries are hashed
into blocks by term, so their vectors, the vast majority, stay local to the task that computes them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
    zip_with,
)

from ranksmith.functions.vectors import to_list_array, to_matrix
from ranksmith.operators.common.joins import join_group_aggregates
from ranksmith.operators.text.vectors import DocumentVectors
from ranksmith.runtime.limits import (
    BROADCAST_BYTES,
    PARTITION_ROWS,
    choose_num_partitions,
)
from ranksmith.runtime.scratch import cached
from ranksmith.runtime.session import session_settings
from ranksmith.runtime.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_VECTOR_OVERHEAD_BYTES = 88
_BATCH_ROWS = 10_000


def sum_weighted_vectors(entries: DataFrame, key: str, width: int) -> DataFrame:
    """Return ``(key, vector)``, summing ``weight * vector`` per key."""
    sum_exprs = ", ".join(f"sum(weight * vector[{dim}])" for dim in range(width))
    return entries.groupBy(key).agg(expr(f"array({sum_exprs})").alias("vector"))


@dataclass(frozen=True)
class TermMatrix:
    """A cached TF-IDF matrix; see :func:`term_matrix`. A ``basis`` has one ``(doc, vector)`` row per document."""

    entries: DataFrame
    """``(doc, term, weight, block)``, partitioned by document. ``block`` is null for common terms."""

    rare: DataFrame
    """The rare-term entries, partitioned by block."""

    routes: DataFrame
    """The distinct ``(doc, block)`` pairs of the rare-term entries, partitioned by document."""

    partitions: int
    width: int

    def to_terms(self, basis: DataFrame) -> DataFrame:
        """Return ``(term, vector)``, the weighted sum of document vectors for each term."""
        basis = self._by_document(basis)
        return self._common_terms(basis).union(
            self._through_blocks(basis, "doc", "term")
        )

    def there_and_back(self, basis: DataFrame) -> DataFrame:
        """Add ``image`` to ``basis``: the weighted sum of the :meth:`to_terms` vectors of each document's terms."""
        basis = self._by_document(basis)
        common_sums = sum_weighted_vectors(
            self._common.join(broadcast(self._common_terms(basis)), "term"),
            "doc",
            self.width,
        )
        block_sums = self._by_document(
            self._through_blocks(basis, "doc", "term", "doc")
        )
        rare_sums = sum_weighted_vectors(
            block_sums.withColumn("weight", lit(1.0)), "doc", self.width
        )
        partial_sums = (
            coalesce(name, array_repeat(lit(0.0), self.width))
            for name in ("common", "rare")
        )
        return (
            basis.join(common_sums.toDF("doc", "common").hint("merge"), "doc", "left")
            .join(rare_sums.toDF("doc", "rare").hint("merge"), "doc", "left")
            .select(
                "doc",
                "vector",
                zip_with(*partial_sums, lambda left, right: left + right).alias(
                    "image"
                ),
            )
        )

    @property
    def _common(self) -> DataFrame:
        return self.entries.filter(col("block").isNull())

    def _by_document(self, df: DataFrame) -> DataFrame:
        # Filter nulls up front. Inner joins would otherwise push this filter into their own branch, preventing exchange reuse.
        return df.filter(col("doc").isNotNull()).repartition(self.partitions, "doc")

    def _common_terms(self, basis: DataFrame) -> DataFrame:
        return sum_weighted_vectors(
            self._common.join(basis.hint("merge"), "doc"), "term", self.width
        )

    def _through_blocks(self, basis: DataFrame, *path: str) -> DataFrame:
        """Multiply the vectors by each block, once per consecutive (source, target) column pair in ``path``."""
        width = self.width

        def multiply_block(entries: pa.Table, vectors: pa.Table) -> pa.Table:
            for source_col, target_col in pairwise(path):
                vectors = _sparse_dense_multiply(
                    entries, vectors, source_col, target_col, width
                )
            return pa.Table.from_batches(vectors.to_batches(_BATCH_ROWS))

        routed_vectors = self.routes.join(basis.hint("merge"), "doc").toDF(
            "doc", "to", "vector"
        )
        schema = f"{path[-1]} {dict(self.rare.dtypes)[path[-1]]}, vector array<double>"
        return (
            self.rare.groupBy(col("block"))
            .cogroup(routed_vectors.groupBy(col("to")))
            .applyInArrow(multiply_block, schema)
        )


@contextmanager
def term_matrix(vectors: DocumentVectors, width: int) -> Iterator[TermMatrix]:
    """Cache the matrix for the duration of the context, for multiplication by ``width``-dimensional vectors."""
    counts = vectors.counts
    docs = vectors.docs.table
    terms = vectors.terms.table
    spark = counts.frame.sparkSession
    # A task streams its entries but holds one running sum per document in memory.
    num_partitions = choose_num_partitions(spark, max(counts.rows // 2, docs.rows * 8))
    # Each partition shuffles one partial sum per common term. Cap their total at the shuffle cost of one block.
    max_common_terms = min(
        2 * docs.rows // num_partitions,
        BROADCAST_BYTES.of(spark) // (8 * width + _VECTOR_OVERHEAD_BYTES),
    )
    doc_freq_cutoff, num_rare_entries = _find_rare_term_cutoff(
        terms.frame, max_common_terms
    )
    num_blocks = max(1, math.ceil(num_rare_entries / PARTITION_ROWS.of(spark)))
    block_id = when(
        col("df") <= doc_freq_cutoff, pmod(xxhash64("term"), lit(num_blocks))
    )
    entries = (
        join_group_aggregates(
            counts, terms.view(lambda df: df.select("term", "df")), "term", "df"
        )
        .repartition(num_partitions, "doc")
        .join(docs.frame.hint("merge"), "doc")
        .select(
            "doc",
            "term",
            (vectors.tfidf / col("length")).alias("weight"),
            block_id.alias("block"),
        )
    )
    rare_entries = entries.filter(col("block").isNotNull())
    # Use extra partitions so that two blocks rarely hash to the same one.
    rare_by_block = rare_entries.repartition(
        2 * num_blocks, "block"
    ).sortWithinPartitions("block")
    routes = rare_entries.select("doc", "block").distinct().sortWithinPartitions("doc")
    with (
        # A join would otherwise increase the partition count, and with it the number of partial sums.
        session_settings(spark, {"spark.sql.shuffle.partitions": num_partitions}),
        cached(counts.like(entries)),
        cached(counts.like(rare_by_block)),
        cached(counts.like(routes)),
    ):
        yield TermMatrix(entries, rare_by_block, routes, num_partitions, width)


def _find_rare_term_cutoff(terms: DataFrame, max_common_terms: int) -> tuple[int, int]:
    """Return the lowest ``df`` exceeded by at most ``max_common_terms`` terms, and the entry count of the remaining terms."""
    histogram = terms.groupBy("df").count().toArrow().sort_by([("df", "descending")])
    doc_freqs = histogram["df"].to_numpy()
    n_terms = histogram["count"].to_numpy()
    is_rare = np.cumsum(n_terms) > max_common_terms
    return int(doc_freqs[is_rare].max(initial=0)), int(
        doc_freqs[is_rare] @ n_terms[is_rare]
    )


def _sparse_dense_multiply(
    entries: pa.Table, vectors: pa.Table, source_col: str, target_col: str, width: int
) -> pa.Table:
    """Return ``(target_col, vector)``, summing ``weight * vector`` per target, given ``(source_col, vector)`` rows."""
    source_indices = (
        pc.index_in(entries[source_col], vectors[source_col].combine_chunks())
        .to_numpy()
        .astype(np.intp)
    )
    targets = entries[target_col].combine_chunks().dictionary_encode()
    target_indices = targets.indices.to_numpy().astype(np.intp)
    weights = entries["weight"].to_numpy()
    dense_chunks = [to_matrix(chunk, width) for chunk in vectors["vector"].chunks]
    sums = np.empty((len(targets.dictionary), width))
    for dim in range(width):
        sums[:, dim] = np.bincount(
            target_indices,
            weights
            * np.concatenate([chunk[:, dim] for chunk in dense_chunks])[source_indices],
        )
    return pa.table({target_col: targets.dictionary, "vector": to_list_array(sums)})
