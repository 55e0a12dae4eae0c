"""Latent semantic analysis (LSA): fit and search a low-rank concept space for the TF-IDF matrix.

The space is computed by randomised subspace iteration (Halko, Martinsson and Tropp, 2011). Matrix products
do not move the TF-IDF matrix, and fitting collects only square matrices whose size depends on the rank.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, expr, lit, pmod, xxhash64
from pyspark.sql.types import DoubleType, StructType

from ranksmith.errors import ConvergenceError
from ranksmith.functions.text import inverse_frequency
from ranksmith.functions.vectors import to_list_array, to_matrix
from ranksmith.operators.common.joins import lookup_join
from ranksmith.operators.common.small import sum_over_batches
from ranksmith.operators.text.products import sum_weighted_vectors, term_matrix
from ranksmith.operators.text.search import get_top_documents
from ranksmith.operators.text.vectors import DocumentVectors
from ranksmith.runtime.scratch import (
    IterationCheckpoints,
    MaterializedTable,
    checkpoint,
    measure,
)
from ranksmith.runtime.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Extra dimensions beyond the target rank, which improve the accuracy of the smallest retained components.
_OVERSAMPLING_DIMS = 8
_QUERIES_PER_SCAN = 1024


@dataclass(frozen=True)
class LsaModel:
    vectors: DocumentVectors
    terms: DataFrame
    """Term embeddings as ``(term, vector)``, indexed by term key."""

    documents: DataFrame
    """Document embeddings as ``(doc, vector)``, indexed by document key."""

    strengths: tuple[float, ...]
    """The singular value of each concept, in descending order."""


def fit_lsa(
    vectors: DocumentVectors,
    rank: int = 16,
    tolerance: float = 0.002,
    max_passes: int = 100,
) -> LsaModel:
    """Fit an LSA model with the top ``rank`` concepts of a corpus.

    Iteration stops once the relative change in every singular value is within ``tolerance``. Each pass
    shifts the spectrum down by half the smallest eigenvalue, which roughly doubles the convergence rate.
    """
    width = rank + _OVERSAMPLING_DIMS
    random_signs_sql = ", ".join(
        f"bit_get(xxhash64(term, {dim // 64}), {dim % 64}) - 0.5D"
        for dim in range(width)
    )
    checkpoints = IterationCheckpoints()
    prev_singular_values = np.zeros(rank)
    with term_matrix(vectors, width) as matrix:
        initial_df = matrix.entries.withColumn(
            "vector", expr(f"array({random_signs_sql})")
        )
        documents = checkpoints.save(
            sum_weighted_vectors(initial_df, "doc", width)
        ).frame
        basis_df = _multiply_by_matrix(
            documents, _compute_whitening_matrix(_compute_gram_matrix(documents, width))
        )
        for _ in range(max_passes):
            state_df = checkpoints.save(matrix.there_and_back(basis_df)).frame
            combined_df = state_df.select(
                "doc", concat("vector", "image").alias("vector")
            )
            combined_gram = _compute_gram_matrix(combined_df, 2 * width)
            # The basis times its image is the Gram matrix of the term vectors, so they need not be materialised.
            gram = (combined_gram[:width, width:] + combined_gram[width:, :width]) / 2
            eigenvalues = np.maximum(np.linalg.eigvalsh(gram), 0)
            singular_values = np.sqrt(eigenvalues[-rank:])
            if np.all(
                np.abs(singular_values - prev_singular_values)
                <= tolerance * singular_values + 1e-6 * singular_values[-1]
            ):
                break
            shift = np.vstack([-eigenvalues[0] / 2 * np.eye(width), np.eye(width)])
            basis_df, prev_singular_values = (
                _multiply_by_matrix(
                    combined_df,
                    shift @ _compute_whitening_matrix(shift.T @ combined_gram @ shift),
                ),
                singular_values,
            )
        else:
            raise ConvergenceError(
                f"the concepts did not settle in {max_passes} passes"
            )
        terms = checkpoint(matrix.to_terms(state_df.drop("image")))
        documents = state_df.select("doc", col("image").alias("vector"))

    whitening = _compute_whitening_matrix(gram)
    eigenvalues, eigenvectors = np.linalg.eigh(
        whitening.T @ _compute_gram_matrix(documents, width) @ whitening
    )
    projection = whitening @ eigenvectors[:, ::-1][:, :rank]
    singular_values = np.sqrt(np.maximum(eigenvalues[::-1][:rank], 0))
    embeddings = (_multiply_by_matrix(df, projection) for df in (terms, documents))
    return LsaModel(vectors, *embeddings, tuple(singular_values))


def search_lsa(
    model: LsaModel, query_terms: MaterializedTable, k: int = 10
) -> DataFrame:
    """Return each query's top ``k`` documents by cosine similarity as ``(query_id, place, doc, score, shared_words)``.

    A query vector is the IDF-weighted sum of its term vectors. Queries with no in-vocabulary terms return no rows.
    ``shared_words`` counts the distinct query terms that occur in the document and may be zero.
    Each task multiplies its documents by a bounded block of queries and emits only the top matches per batch.
    """
    vectors = model.vectors
    rank = len(model.strengths)
    weight = (col("repeats") * inverse_frequency(vectors.n_docs, "df")).alias("weight")
    known_terms = measure(
        lookup_join(
            vectors.terms.table, query_terms.renamed(term="name"), "name"
        ).select("query_id", "term", weight)
    )
    queries = measure(
        sum_weighted_vectors(
            lookup_join(model.terms, known_terms, "term"), "query_id", rank
        )
    )
    n_scans = max(1, math.ceil(queries.rows / _QUERIES_PER_SCAN))
    query_blocks = (
        queries.frame.filter(pmod(xxhash64("query_id"), lit(n_scans)) == scan)
        for scan in range(n_scans)
    )
    candidates = measure(
        reduce(
            DataFrame.unionByName,
            (
                _find_nearest_documents(model.documents, block, rank, k)
                for block in query_blocks
            ),
        )
    )

    restored = vectors.docs.restore(
        candidates.like(candidates.frame.withColumn("key", col("doc"))), "doc"
    )
    top_docs_df = checkpoint(get_top_documents(restored, k))
    lookup_keys_df = top_docs_df.join(known_terms.frame, "query_id").select(
        "query_id", "key", "term"
    )
    shared_counts_df = (
        lookup_join(vectors.counts.renamed(doc="key"), lookup_keys_df, ["key", "term"])
        .groupBy("query_id", "key")
        .count()
    )
    return top_docs_df.join(shared_counts_df, ["query_id", "key"], "left").select(
        "query_id",
        "place",
        "doc",
        "score",
        coalesce("count", lit(0)).alias("shared_words"),
    )


def _compute_gram_matrix(df: DataFrame, width: int) -> np.ndarray:
    def compute_batch_gram(batch: pa.RecordBatch) -> np.ndarray:
        matrix = to_matrix(batch["vector"], width)
        return matrix.T @ matrix

    return sum_over_batches(df.select("vector"), compute_batch_gram, (width, width))


def _compute_whitening_matrix(gram: np.ndarray) -> np.ndarray:
    """Return the transform that orthonormalises columns with this Gram matrix and zeroes linearly dependent ones."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    return eigenvectors / np.sqrt(
        np.where(eigenvalues > 1e-12 * eigenvalues[-1], eigenvalues, np.inf)
    )


def _multiply_by_matrix(df: DataFrame, matrix: np.ndarray) -> DataFrame:
    def multiply_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            product = to_list_array(to_matrix(batch["vector"], len(matrix)) @ matrix)
            yield batch.set_column(
                batch.schema.get_field_index("vector"), "vector", product
            )

    return df.mapInArrow(multiply_batches, df.schema)


def _to_unit_vectors(vectors: pa.ListArray, rank: int) -> np.ndarray:
    matrix = to_matrix(vectors, rank)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


def _find_nearest_documents(
    documents: DataFrame, queries: DataFrame, rank: int, k: int
) -> DataFrame:
    query_table = queries.toArrow()
    query_ids = query_table["query_id"].combine_chunks()
    query_vectors = _to_unit_vectors(query_table["vector"].combine_chunks(), rank)

    def select_top_k_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cosines = _to_unit_vectors(batch["vector"], rank) @ query_vectors.T
            batch_k = min(k, batch.num_rows)
            # Include near ties so that the final ranking does not depend on batch boundaries.
            doc_idx, query_idx = np.nonzero(
                cosines >= np.partition(cosines, -batch_k, axis=0)[-batch_k] - 1e-9
            )
            yield pa.record_batch(
                {
                    "query_id": query_ids.take(query_idx),
                    "doc": batch["doc"].take(doc_idx),
                    "score": cosines[doc_idx, query_idx],
                }
            )

    schema = StructType([queries.schema["query_id"], documents.schema["doc"]]).add(
        "score", DoubleType()
    )
    return documents.mapInArrow(select_top_k_per_batch, schema)
