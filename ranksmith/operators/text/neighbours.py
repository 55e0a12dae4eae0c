"""Approximate nearest neighbours by TF-IDF cosine similarity, in rounds that are each linear in the index size.

Nearly all documents share a common term, so an exact search is quadratic. Instead, documents are
sorted by blocking keys that similar documents tend to share and split into small buckets, and exact
pairwise cosines are computed within each bucket. The keys are weighted MinHash signatures of the full
vectors and, from the second round on, the neighbours found so far, so that neighbours of neighbours
are compared. A frequent key is never truncated: it spans multiple buckets, in a new order each round.
Every round shuffles each vector to all of its buckets, so vectors are packed to reduce shuffle size.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import count, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    lit,
    log,
    min_by,
    shiftright,
    when,
    xxhash64,
)

from ranksmith.operators.common.joins import join_group_aggregates
from ranksmith.operators.common.ordering import (
    order_by_score_desc,
    top_k,
    with_exclusive_running_total,
)
from ranksmith.operators.text.packed import (
    VectorUnpacker,
    assign_term_ids,
    pack_term_counts,
)
from ranksmith.operators.text.vectors import DocumentVectors
from ranksmith.runtime.limits import choose_num_partitions
from ranksmith.runtime.scratch import (
    IterationCheckpoints,
    MaterializedTable,
    cached,
    measure,
)
from ranksmith.runtime.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_DOCS_PER_BUCKET = 64
_SIGNATURES_PER_ROUND = 3
_SLICE_BITS = 14
_MAX_CHUNKS_PER_SLICE = 128


@dataclass(frozen=True)
class _PackedVectors:
    pieces: DataFrame
    """Vector chunks as ``(doc, first, packed, length, bar)``. ``bar`` is the document's cosine pruning threshold."""

    unpacker: VectorUnpacker

    def to_improve(self, found: MaterializedTable | None, k: int) -> _PackedVectors:
        """Raise the threshold of documents with ``k`` neighbours to their lowest cosine, allowing ties at nine decimals."""
        if found is None:
            return self
        thresholds_df = found.frame.groupBy("doc").agg(
            when(F.count("*") == k, F.min("cosine") - 2e-9).alias("bar")
        )
        return replace(
            self,
            pieces=self.pieces.drop("bar")
            .join(thresholds_df.hint("merge"), "doc", "left")
            .fillna(0.0, "bar"),
        )


def find_similar_documents(
    vectors: DocumentVectors, k: int = 5, tolerance: float = 0.02
) -> DataFrame:
    """Return up to ``k`` neighbours per document, with exact cosines, as ``(doc, place, neighbour, cosine)``.

    Iteration stops once a round increases the sum of all cosines by no more than the relative ``tolerance``.
    """
    checkpoints = IterationCheckpoints()
    found = None
    prev_total = 0.0
    with _by_document(vectors) as (entries, packed):
        for seed in count():
            pairs_df = _compare(
                packed.to_improve(found, k),
                _assign_bucket_slots(_keys(entries, found, seed), seed),
                k,
            )
            candidates_df = (
                pairs_df if found is None else pairs_df.unionByName(found.frame)
            )
            deduplicated_df = (
                candidates_df.repartition("doc")
                .groupBy("doc", "neighbour")
                .agg(F.max("cosine").alias("cosine"))
            )
            top_k_df = top_k(
                deduplicated_df, ["doc"], order_by_score_desc("cosine", "neighbour"), k
            ).drop("place")
            found = checkpoints.save(
                top_k_df, total=coalesce(F.sum("cosine"), lit(0.0))
            )
            if found.totals["total"] - prev_total <= (tolerance + 1e-12) * prev_total:
                break
            prev_total = found.totals["total"]
    top_k_df = top_k(
        vectors.docs.restore(found, "neighbour"),
        ["doc"],
        order_by_score_desc("cosine", "neighbour"),
        k,
    )
    return vectors.docs.restore(top_k_df, "doc").select(
        "doc", "place", "neighbour", "cosine"
    )


@contextmanager
def _by_document(
    vectors: DocumentVectors,
) -> Iterator[tuple[DataFrame, _PackedVectors]]:
    """Yield unnormalised ``(doc, term, weight)`` rows and packed vectors, partitioned by document and cached for all rounds."""
    terms = assign_term_ids(vectors)
    norms_df = vectors.docs.table.frame.select("doc", "length")
    # Packing sorts each partition, so use smaller partitions than usual.
    n_partitions = choose_num_partitions(norms_df.sparkSession, 4 * vectors.counts.rows)
    counts_df = join_group_aggregates(vectors.counts, terms, "term", "df").repartition(
        n_partitions, "doc"
    )
    chunks_df = (
        pack_term_counts(counts_df)
        .repartition(n_partitions, "doc")
        .join(norms_df.hint("merge"), "doc")
    )
    with cached(vectors.counts.like(counts_df)), cached(vectors.counts.like(chunks_df)):
        yield (
            counts_df.select("doc", "term", vectors.tfidf.alias("weight")),
            _PackedVectors(
                chunks_df.withColumn("bar", lit(0.0)),
                VectorUnpacker.of(terms.frame, vectors.n_docs),
            ),
        )


def _keys(entries: DataFrame, found: MaterializedTable | None, seed: int) -> DataFrame:
    """Return ``(doc, key)`` blocking keys from weighted MinHash signatures and the neighbours found so far.

    Each signature samples one term with probability proportional to its squared weight. All documents
    use the same hash functions, so more similar documents are more likely to share a signature.
    """
    term_hashes = [
        xxhash64(lit(seed), lit(i), "term") for i in range(_SIGNATURES_PER_ROUND)
    ]
    signatures = [
        min_by(
            xxhash64(term_hash), -log(term_hash / 2.0**64 + 0.5) / F.pow("weight", 2)
        )
        for term_hash in term_hashes
    ]
    signature_keys_df = (
        entries.groupBy("doc")
        .agg(array(*signatures).alias("keys"))
        .select("doc", explode("keys").alias("key"))
    )
    if found is None:
        return signature_keys_df
    neighbour_keys_df = found.frame.select(
        "doc", explode(array(xxhash64("doc"), xxhash64("neighbour"))).alias("key")
    )
    return signature_keys_df.union(neighbour_keys_df.distinct())


def _assign_bucket_slots(keys_df: DataFrame, seed: int) -> MaterializedTable:
    """Return ``(doc, seat)`` slot assignments. Equal keys get consecutive slots, and documents are deduplicated per bucket."""
    hashed_df = measure(keys_df).frame.withColumn(
        "draw", xxhash64(lit(seed), "key", "doc")
    )
    slots_df = with_exclusive_running_total(
        hashed_df,
        "seat",
        lit(1),
        [],
        ["key", "draw"],
        shiftright("key", 64 - _SLICE_BITS),
    )
    deduplicated_df = slots_df.groupBy(
        "doc", floor(col("seat") / _DOCS_PER_BUCKET)
    ).agg(F.min("seat").alias("seat"))
    return measure(deduplicated_df.select("doc", "seat"))


def _compare(packed: _PackedVectors, seats: MaterializedTable, k: int) -> DataFrame:
    """Return ``(doc, neighbour, cosine)`` for each document's top ``k`` matches per bucket that exceed its threshold."""
    unpacker = packed.unpacker

    def select_top_k_per_bucket(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, bucket_slices in groupby(_iter_bucket_slices(batches), itemgetter(0)):
            members, cosines = _compute_bucket_cosines(
                (batch for _, batch in bucket_slices), unpacker
            )
            np.fill_diagonal(cosines, 0)
            top_indices = np.argsort(-cosines, axis=1, kind="stable")[:, :k]
            top_cosines = np.take_along_axis(cosines, top_indices, axis=1)
            doc_idx, rank_idx = np.nonzero(
                top_cosines > np.maximum(members["bar"].to_numpy(), 0)[:, None]
            )
            docs = members["doc"]
            neighbour_idx = top_indices[doc_idx, rank_idx]
            yield pa.record_batch(
                {
                    "doc": docs.take(doc_idx),
                    "neighbour": docs.take(neighbour_idx),
                    "cosine": top_cosines[doc_idx, rank_idx],
                }
            )

    bucket = floor(col("seat") / _DOCS_PER_BUCKET)
    doc_type = dict(seats.frame.dtypes)["doc"]
    assigned_df = packed.pieces.join(seats.frame.hint("merge"), "doc")
    sorted_df = assigned_df.repartition(bucket).sortWithinPartitions(bucket, "first")
    return sorted_df.mapInArrow(
        select_top_k_per_bucket, f"doc {doc_type}, neighbour {doc_type}, cosine double"
    )


def _iter_bucket_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split sorted batches of vector chunks into bounded slices that each belong to a single bucket."""
    for batch in batches:
        buckets = batch["seat"].to_numpy() // _DOCS_PER_BUCKET
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(buckets, prepend=-1)), len(buckets)]
        ):
            for offset in range(start, stop, _MAX_CHUNKS_PER_SLICE):
                yield buckets[start], batch[
                    offset : min(offset + _MAX_CHUNKS_PER_SLICE, stop)
                ]


def _compute_bucket_cosines(
    batches: Iterator[pa.RecordBatch], unpacker: VectorUnpacker
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return a bucket's ``(seat, doc, bar)`` rows in slot order and their pairwise cosine matrix.

    Chunks are sorted by first term ID, so all terms below a batch's first ID are complete and can be flushed.
    """
    cosines = np.zeros((_DOCS_PER_BUCKET, _DOCS_PER_BUCKET))
    members = []
    pending = np.empty((3, 0))
    for batch in batches:
        is_complete = pending[0] < batch["first"][0].as_py()
        if is_complete.any():
            cosines += _compute_partial_dot_products(*pending[:, is_complete])
        row_idx, terms, weights = unpacker.entries(batch)
        pending = np.hstack(
            [
                pending[:, ~is_complete],
                [
                    terms,
                    (batch["seat"].to_numpy() % _DOCS_PER_BUCKET)[row_idx],
                    weights,
                ],
            ]
        )
        members = [pa.concat_batches([*members, batch.select(["seat", "doc", "bar"])])]
    used_slots, row_idx = np.unique(
        members[0]["seat"].to_numpy() % _DOCS_PER_BUCKET, return_index=True
    )
    return (
        members[0].take(row_idx),
        (cosines + _compute_partial_dot_products(*pending))[
            np.ix_(used_slots, used_slots)
        ],
    )


def _compute_partial_dot_products(
    terms: np.ndarray, seats: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the contribution of these entries to the bucket's pairwise cosine matrix."""
    _, term_idx, doc_counts = np.unique(terms, return_inverse=True, return_counts=True)
    is_shared = doc_counts > 1
    shared_idx = np.flatnonzero(is_shared[term_idx])
    shared_weights = np.zeros((is_shared.sum(), _DOCS_PER_BUCKET))
    shared_weights[
        np.cumsum(is_shared)[term_idx[shared_idx]] - 1, seats[shared_idx].astype(int)
    ] = weights[shared_idx]
    return shared_weights.T @ shared_weights
