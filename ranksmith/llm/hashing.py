"""Tokenization and 64-bit word hashing for operators that process Arrow batches of text on executors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ranksmith.runtime.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Texts are processed in batches of about this many bytes, regardless of the Arrow batch size.
_BATCH_BYTES = 512 * 1024

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class WordBatch:
    """Dictionary-encoded words of consecutive texts. Text ``i`` spans ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        distinct_words = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )[self.codes]

    def earlier(self, values: np.ndarray, distance: int) -> np.ndarray:
        """Lag the per-word ``values`` by ``distance`` positions within each text, padding with 0."""
        shifted = np.roll(values, distance)
        pad_indices = (self.offsets[:-1, None] + np.arange(distance)).ravel()
        shifted[pad_indices[pad_indices < len(values)]] = 0
        return shifted


def split_words(texts: pa.Array) -> Iterator[WordBatch]:
    """Split ``texts`` on ASCII whitespace, yielding size-bounded batches of whole texts. A null text has no words."""
    texts = texts.fill_null("")
    batch_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // _BATCH_BYTES
    )
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(texts)]
    ):
        tokens = pc.ascii_split_whitespace(texts[start:end])
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        offsets = tokens.offsets.to_numpy()
        yield WordBatch(
            encoded.dictionary,
            codes[is_word],
            offsets - np.searchsorted(np.flatnonzero(~is_word), offsets),
        )


def combine_hashes(hash_arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Combine equal-length arrays element-wise into one order-sensitive hash per position."""
    combined = np.zeros_like(hash_arrays[0])
    for hashes in hash_arrays:
        combined += hashes
        combined *= _HASH_MULTIPLIER
        combined ^= combined >> np.uint64(32)
    return combined
