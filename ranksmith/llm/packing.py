"""Pack documents into training sequences by best-fit bin packing, separating those that should not share a context."""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ranksmith.llm.frames import store
from ranksmith.runtime.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Number of low bits in a sequence id that hold its index within the pool. The high bits hold the pool id.
_SEQUENCE_ID_BITS = 32


def pack_sequences(
    docs: DataFrame, capacity: int = 2048, pool_pieces: int = 4096
) -> DataFrame:
    """Return the packing plan: ``(doc_id, source, first_token, n_tokens, sequence_id, offset)`` per document piece.

    ``docs`` must have ``doc_id``, ``n_tokens``, ``source`` and ``cluster`` (e.g. a near-duplicate
    component id). Each sequence holds at most ``capacity`` tokens, and at most one piece per source
    and per cluster. Only documents longer than ``capacity`` are split, into full sequences plus a remainder.

    Pieces are hash-partitioned into pools of about ``pool_pieces``, which spreads a skewed source or
    cluster evenly. Each pool is packed using best-fit decreasing, with ties going to the oldest
    sequence. Sequence ids are unique but not consecutive.

    A null source or cluster never conflicts, so an all-null column disables that constraint. A document
    with a null or non-positive length produces one row with no tokens and no sequence. Duplicate rows
    are packed separately, and other columns are ignored.
    """
    pieces = _split_and_pool_documents(docs, col("n_tokens"), capacity, pool_pieces)
    placement_cols = [
        lit(None).cast("long").alias(name) for name in ("sequence_id", "offset")
    ]
    schema = pieces.select(
        "doc_id", "source", "first_token", "n_tokens", *placement_cols
    ).schema
    arrow_schema = to_arrow_schema(schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool in _pack_pools(
            (row for batch in batches for row in batch.to_pylist()),
            capacity,
            pool_pieces,
        ):
            yield pa.RecordBatch.from_pylist(list(pool), arrow_schema)

    return pieces.mapInArrow(pack_partition, schema)


def fill_sequences(
    docs: DataFrame, capacity: int = 2048, pool_pieces: int = 4096
) -> DataFrame:
    """Build the sequences planned by :func:`pack_sequences` as unpadded ``(sequence_id, tokens, doc_ids, offsets)`` rows.

    ``docs`` must have an integer array column ``tokens`` instead of ``n_tokens``. Each piece carries its
    own tokens, so they are shuffled only once. ``offsets`` gives the start of the piece for each entry in
    ``doc_ids``, for use in attention masks. Documents with null or empty ``tokens`` are skipped.
    """
    pieces = _split_and_pool_documents(
        docs.where(size("tokens") > 0),
        size("tokens"),
        capacity,
        pool_pieces,
        ["tokens"],
    )
    dtypes = dict(pieces.dtypes)
    schema = f"sequence_id long, tokens {dtypes['tokens']}, doc_ids array<{dtypes['doc_id']}>, offsets array<long>"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_pieces(batch: pa.RecordBatch) -> Iterator[dict]:
        for piece, tokens in zip(
            batch.drop_columns("tokens").to_pylist(), batch["tokens"], strict=True
        ):
            yield {**piece, "tokens": tokens.values}

    def build_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool in _pack_pools(
            (piece for batch in batches for piece in iter_pieces(batch)),
            capacity,
            pool_pieces,
        ):
            sequences = groupby(
                sorted(pool, key=itemgetter("sequence_id", "offset")),
                itemgetter("sequence_id"),
            )
            yield pa.RecordBatch.from_pylist(
                [_concat_pieces(list(group)) for _, group in sequences], arrow_schema
            )

    return pieces.mapInArrow(build_sequences, schema)


def _split_and_pool_documents(
    docs: DataFrame,
    n_tokens: Column,
    capacity: int,
    pool_pieces: int,
    array_cols: Sequence[str] = (),
) -> DataFrame:
    """Split ``docs`` into pieces, slicing ``array_cols`` to match, then partition by ``pool`` and sort longest first."""
    if capacity < 1 or pool_pieces < 1:
        raise ValueError("the capacity and the size of a pool must be positive")
    length = greatest(n_tokens.cast("long"), lit(0))

    def build_piece(start: Column) -> Column:
        slices = [
            F.slice(name, start.cast("int") + 1, capacity).alias(name)
            for name in array_cols
        ]
        return struct(
            start.alias("first_token"),
            least(length - start, lit(capacity)).alias("n_tokens"),
            *slices,
        )

    start_offsets = sequence(
        lit(0).cast("long"), greatest(length - 1, lit(0)), lit(capacity).cast("long")
    )
    conflict_cols = [col(name).cast("string") for name in ("source", "cluster")]
    pieces = store(
        docs.select(
            "doc_id",
            *conflict_cols,
            length.alias("length"),
            inline(transform(start_offsets, build_piece)),
        )
    )
    n_pools = max(1, math.ceil(pieces.rows / pool_pieces))
    hashed = pieces.frame.withColumn(
        "draw", xxhash64(*pieces.frame.drop(*array_cols).columns)
    )
    pooled = hashed.withColumn("pool", pmod("draw", lit(n_pools)))
    return pooled.repartition("pool").sortWithinPartitions(
        "pool", desc("n_tokens"), "draw"
    )


def _pack_pools(
    pieces: Iterable[dict], capacity: int, pool_pieces: int
) -> Iterator[Sequence[dict]]:
    """Pack each pool in turn and yield its pieces with ``sequence_id`` and ``offset`` assigned."""
    for pool_id, group in groupby(pieces, itemgetter("pool")):
        next_id = pool_id << _SEQUENCE_ID_BITS
        # Only duplicate rows can overflow a pool, because they have the same hash.
        for batch in batched(group, 2 * pool_pieces):
            next_id = _pack_best_fit(batch, capacity, next_id)
            yield batch


def _concat_pieces(pieces: Sequence[dict]) -> dict:
    return {
        "sequence_id": pieces[0]["sequence_id"],
        "tokens": np.concatenate([piece["tokens"] for piece in pieces]),
        "doc_ids": [piece["doc_id"] for piece in pieces],
        "offsets": [piece["offset"] for piece in pieces],
    }


def _pack_best_fit(pieces: Sequence[dict], capacity: int, next_id: int) -> int:
    """Set each piece's ``sequence_id`` (starting at ``next_id``) and ``offset`` in place, and return the next unused id.

    Open bins are sorted by remaining capacity, and track their sources and clusters in two bitmasks.
    The search starts at the fullest bin that fits the piece and stops at the first one with no conflict.
    """
    bins: list[tuple[int, int, int, int]] = []
    source_bits: dict[str, int] = {}
    cluster_bits: dict[str, int] = {}
    for piece in pieces:
        length = piece["n_tokens"]
        if not length:
            continue
        source_mask = _get_key_bitmask(source_bits, piece["source"])
        cluster_mask = _get_key_bitmask(cluster_bits, piece["cluster"])
        for idx in range(bisect_left(bins, (length,)), len(bins)):
            remaining, sequence_id, bin_sources, bin_clusters = bins[idx]
            if not (bin_sources & source_mask or bin_clusters & cluster_mask):
                del bins[idx]
                break
        else:
            remaining = capacity
            sequence_id = next_id
            bin_sources = 0
            bin_clusters = 0
            next_id += 1
        piece.update(sequence_id=sequence_id, offset=capacity - remaining)
        if remaining > length:
            insort(
                bins,
                (
                    remaining - length,
                    sequence_id,
                    bin_sources | source_mask,
                    bin_clusters | cluster_mask,
                ),
            )
    return next_id


def _get_key_bitmask(bit_positions: dict[str, int], key: str | None) -> int:
    return 0 if key is None else 1 << bit_positions.setdefault(key, len(bit_positions))
