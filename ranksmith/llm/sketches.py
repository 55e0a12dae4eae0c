"""Bottom-k sketches of shingle sets: the executor-side steps of ``near_dedup``."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import batched, chain, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ranksmith.llm.hashing import combine_hashes, split_words
from ranksmith.runtime.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

SKETCH_SCHEMA = "digest binary, n_shingles long, sketch array<long>"

_PADDING = np.iinfo(np.int64).max
_EDGE_BATCH_SIZE = 10_000


class _ComparisonNode(NamedTuple):
    """A node in the comparison group identified by ``meeting``.

    Nodes with ``is_guest`` set are probe-only, and the rest form the build side. A node with ``visits``
    set is compared against the build side.
    """

    meeting: int
    is_guest: bool
    visits: bool
    component: int
    shingles: np.ndarray


@dataclass(frozen=True)
class BottomK:
    """Settings and methods for near-duplicate detection with bottom-k sketches.

    A text's shingle set holds its distinct n-grams of ``shingle_words`` words, with ASCII letters
    lowercased; a shorter text forms a single shingle. Sketches retain ``size`` values. A pair exactly at
    the Jaccard ``similarity`` threshold is missed with a probability below ``miss_rate``, and more
    similar pairs far more rarely. Pairs below the threshold are never linked.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    size: int = 64
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if (
            not 0 < self.similarity <= 1
            or self.shingle_words < 1
            or self.most_misses >= self.size
        ):
            raise ValueError(
                "the similarity must be above 0 and at most 1, and the sketch large enough to see it"
            )

    @cached_property
    def ratio(self) -> Fraction:
        return Fraction(self.similarity).limit_denominator(10_000)

    @cached_property
    def most_misses(self) -> int:
        """Maximum number of values in a linked pair's union sketch that may belong to only one of the two sets."""
        tail_probability = 0.0
        for mismatches in range(self.size, 0, -1):
            matches = self.size - mismatches
            tail_probability += (
                math.comb(self.size, mismatches)
                * (1 - self.similarity) ** mismatches
                * self.similarity**matches
            )
            if tail_probability > self.miss_rate:
                return mismatches
        return 0

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingle hashes in ascending order, so that its sketch is a prefix."""
        for words in split_words(pc.ascii_lower(texts)):
            word_hashes = words.hashes()
            shingle_hashes = combine_hashes(
                [words.earlier(word_hashes, lag) for lag in range(self.shingle_words)]
            ).view(np.int64)
            for start, end in zip(
                words.offsets[:-1].tolist(), words.offsets[1:].tolist(), strict=True
            ):
                sorted_hashes = np.sort(
                    shingle_hashes[
                        max(start, min(start + self.shingle_words, end) - 1) : end
                    ]
                )
                yield np.concatenate(
                    [
                        sorted_hashes[:1],
                        sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                    ]
                )

    def sketch_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Map ``(doc, text)`` rows to ``doc`` and the ``SKETCH_SCHEMA`` columns. Equal shingle sets have equal digests."""
        for batch in batches:
            digests, sizes, sketches = [], [], []
            for shingles in self.shingle_sets(batch["text"]):
                digests.append(xxhash.xxh3_128_digest(shingles))
                sizes.append(len(shingles))
                sketches.append(shingles[: self.size].copy())
            if digests:
                yield pa.record_batch(
                    {
                        "doc": batch["doc"],
                        "digest": digests,
                        "n_shingles": sizes,
                        "sketch": sketches,
                    }
                )

    def link_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield ``(src, dst)`` edges from comparison nodes and their ``text``.

        The input must be sorted by ``meeting``, with the ``is_guest`` rows last in each group.
        """
        nodes = (
            _ComparisonNode(*fields)
            for batch in batches
            for fields in zip(
                *(batch[name].to_pylist() for name in _ComparisonNode._fields[:-1]),
                self.shingle_sets(batch["text"]),
                strict=True,
            )
        )
        edges = (
            edge
            for _, group in groupby(nodes, attrgetter("meeting"))
            for edge in self._links_among(group)
        )
        for edge_batch in batched(edges, _EDGE_BATCH_SIZE):
            yield pa.record_batch(
                list(np.array(edge_batch, np.int64).T), names=["src", "dst"]
            )

    def _links_among(
        self, nodes: Iterator[_ComparisonNode]
    ) -> Iterator[tuple[int, int]]:
        """Yield one group's edges, buffering only the build side so that any number of probe nodes can be streamed."""
        build_nodes, probe_only_nodes = [], iter(())
        for node in nodes:
            if node.is_guest:
                probe_only_nodes = chain([node], nodes)
                break
            build_nodes.append(node)
        sketches = self._padded(build_node.shingles for build_node in build_nodes)
        components = np.array([build_node.component for build_node in build_nodes])
        index_by_component = {
            build_node.component: index for index, build_node in enumerate(build_nodes)
        }

        for probe in chain(
            (build_node for build_node in build_nodes if build_node.visits),
            probe_only_nodes,
        ):
            probe_component = (
                components[index_by_component[probe.component]]
                if probe.component in index_by_component
                else probe.component
            )
            candidates = np.flatnonzero(components != probe_component)
            for index in candidates[
                self._misses(sketches[candidates], probe.shingles) <= self.most_misses
            ]:
                if components[index] != probe_component and self._is_similar(
                    probe.shingles, build_nodes[index].shingles
                ):
                    yield probe_component, components[index]
                    components[components == components[index]] = probe_component

    def _padded(self, shingle_sets: Iterable[np.ndarray]) -> np.ndarray:
        padding = np.full(self.size, _PADDING)
        return np.array(
            [
                np.concatenate([shingles[: self.size], padding[len(shingles) :]])
                for shingles in shingle_sets
            ]
        )

    def _misses(self, sketches: np.ndarray, shingles: np.ndarray) -> np.ndarray:
        """For each of ``sketches``, count the values in its union sketch with ``shingles`` that are not in both sets."""
        merged = np.sort(
            np.hstack(
                [sketches, self._padded([shingles]).repeat(len(sketches), axis=0)]
            )
        )
        is_valid = merged != _PADDING
        is_duplicate = np.zeros_like(is_valid)
        is_duplicate[:, 1:] = merged[:, 1:] == merged[:, :-1]
        in_union_sketch = is_valid & (np.cumsum(~is_duplicate, axis=1) <= self.size)
        return in_union_sketch.sum(axis=1) - 2 * (in_union_sketch & is_duplicate).sum(
            axis=1
        )

    def _is_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        intersection_size = np.count_nonzero(
            left.take(left.searchsorted(right), mode="clip") == right
        )
        return intersection_size * self.ratio.denominator >= self.ratio.numerator * (
            len(left) + len(right) - intersection_size
        )
