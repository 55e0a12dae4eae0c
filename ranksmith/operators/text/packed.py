"""Lossless compression of document vectors to about two bytes per entry, for shuffle-heavy jobs.

Term IDs are assigned by descending document frequency, so the deltas between a document's IDs are small
and an ID determines the term's IDF. Only deltas and counts are shuffled; weights are recomputed on decoding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ranksmith.functions.text import inverse_frequency
from ranksmith.operators.common.ordering import with_exclusive_running_total
from ranksmith.operators.text.vectors import DocumentVectors
from ranksmith.runtime.scratch import MaterializedTable, measure
from ranksmith.runtime.tasks import register_pickle_by_value

register_pickle_by_value(__name__)


def assign_term_ids(vectors: DocumentVectors) -> MaterializedTable:
    """Return ``(term, df, number)``, where ``number`` is the term ID.

    Terms that occur in only one document get a null ID, as they add nothing to dot products between documents.
    """
    terms_df = vectors.terms.table.frame.select("term", "df")
    shared_terms_df = terms_df.filter(col("df") > 1).withColumn("rarity", -col("df"))
    term_ids_df = with_exclusive_running_total(
        shared_terms_df, "number", lit(1), [], ["rarity", "term"]
    ).drop("rarity")
    return measure(
        term_ids_df.unionByName(
            terms_df.filter(col("df") == 1), allowMissingColumns=True
        )
    )


def pack_term_counts(counts_df: DataFrame) -> DataFrame:
    """Delta-encode ``(doc, number, n)`` rows into ``(doc, first, packed)`` chunks.

    Each chunk covers at most one Arrow batch and starts at term ID ``first``.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            term_ids = batch["number"].to_numpy()
            counts = batch["n"].to_numpy()
            doc_starts = np.flatnonzero(
                np.diff(batch["doc"].dictionary_encode().indices.to_numpy(), prepend=-1)
            )
            deltas = np.diff(term_ids, prepend=0)
            deltas[doc_starts] = 1
            # Deltas are never 0, so 0 serves as an escape marker before the count of a repeated term.
            values = np.column_stack([deltas, np.zeros_like(counts), counts - 1])
            mask = np.column_stack([counts > 0, counts > 1, counts > 1])
            packed = _encode_varints(values[mask], np.cumsum(mask)[3 * doc_starts] - 1)
            yield pa.record_batch(
                {
                    "doc": batch["doc"].take(doc_starts),
                    "first": term_ids[doc_starts],
                    "packed": packed,
                }
            )

    sorted_df = counts_df.filter(col("number").isNotNull()).sortWithinPartitions(
        "doc", "number"
    )
    schema = f"doc {dict(counts_df.dtypes)['doc']}, first bigint, packed binary"
    return sorted_df.select("doc", "number", "n").mapInArrow(encode_batches, schema)


@dataclass(frozen=True)
class VectorUnpacker:
    """Decoder for packed vectors. Holds the distinct IDFs, at most ``2 * sqrt(n_docs)``, and the first term ID of each."""

    starts: np.ndarray
    idfs: np.ndarray

    @classmethod
    def of(cls, term_ids_df: DataFrame, n_docs: int) -> VectorUnpacker:
        grouped_by_idf = term_ids_df.dropna(subset="number").groupBy(
            inverse_frequency(n_docs, "df").alias("idf")
        )
        idf_ranges = (
            grouped_by_idf.agg(F.min("number").alias("start"))
            .toArrow()
            .sort_by("start")
        )
        return cls(idf_ranges["start"].to_numpy(), idf_ranges["idf"].to_numpy())

    def entries(
        self, chunks: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Decode ``(first, packed, length)`` rows into the row index, term ID and weight of every entry."""
        row_idx, values = _decode_varints(chunks["packed"])
        escape_idx = np.flatnonzero(values == 0)
        counts = np.ones(len(values))
        counts[escape_idx - 1], counts[escape_idx], counts[escape_idx + 1] = (
            values[escape_idx + 1] + 1,
            0,
            0,
        )
        delta_idx = np.flatnonzero(counts)
        row_idx = row_idx[delta_idx]
        prefix_sums = np.cumsum(values[delta_idx])
        term_ids = (
            prefix_sums
            + (
                chunks["first"].to_numpy()
                - prefix_sums[np.searchsorted(row_idx, np.arange(len(chunks)))]
            )[row_idx]
        )
        idfs = self.idfs[np.searchsorted(self.starts, term_ids, "right") - 1]
        return (
            row_idx,
            term_ids,
            (1 + np.log10(counts[delta_idx]))
            * idfs
            / chunks["length"].to_numpy()[row_idx],
        )


def _encode_varints(values: np.ndarray, row_starts: np.ndarray) -> pa.Array:
    """Encode ``values`` as varints, starting a new binary row at each index in ``row_starts``.

    Values are written as octal digits, least significant first, two per byte. The high bit (8) of a
    nibble marks the first digit of a value.
    """
    digit_counts = 1 + np.searchsorted(8 ** np.arange(1, 21), values, "right")
    # Pad each row to a byte boundary by adding a leading zero to its first value.
    digit_counts[row_starts] += np.add.reduceat(digit_counts, row_starts) % 2
    value_starts = np.cumsum(digit_counts) - digit_counts
    digits = (
        np.repeat(values, digit_counts)
        >> 3 * _compute_digit_offsets(value_starts, digit_counts.sum())
        & 7
    )
    digits[value_starts] += 8
    data = (digits[::2] + 16 * digits[1::2]).astype(np.uint8)
    return pa.array(
        [row.tobytes() for row in np.split(data, value_starts[row_starts[1:]] // 2)],
        pa.binary(),
    )


def _decode_varints(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`_encode_varints` into arrays of row indices and values."""
    rows = packed.to_pylist()
    data = np.frombuffer(b"".join(rows), np.uint8)
    digits = np.column_stack([data & 15, data >> 4]).ravel()
    value_starts = np.flatnonzero(digits >= 8)
    values = np.add.reduceat(
        (digits & 7) << 3 * _compute_digit_offsets(value_starts, len(digits)),
        value_starts,
    )
    return (
        np.repeat(np.arange(len(rows)), [len(row) for row in rows])[value_starts // 2],
        values,
    )


def _compute_digit_offsets(value_starts: np.ndarray, n_digits: int) -> np.ndarray:
    """Return the offset of each digit from the start of its value."""
    return np.arange(n_digits) - np.repeat(
        value_starts, np.diff(value_starts, append=n_digits)
    )
