"""Text quality classifier: logistic regression on hashed word n-grams, trained with follow-the-regularised-leader.

N-grams are built from both the raw words and their shapes: case, trailing punctuation and whether
the word repeats the previous one. Shape features let the model generalise to words unseen in training.
Feature counts are normalised by the word count, so long and short texts are comparable.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, pmod, xxhash64

from ranksmith.llm.frames import store
from ranksmith.llm.hashing import WordBatch, combine_hashes, split_words
from ranksmith.operators.common.small import create_small_dataframe
from ranksmith.runtime.scratch import checkpoint, clears_checkpoints
from ranksmith.runtime.tasks import register_pickle_by_value
from ranksmith.sources.output_folder import publish_table

register_pickle_by_value(__name__)

# Maximum number of labels sampled per fit. Their ids are broadcast to every executor, at about 50 bytes each.
MAX_EXAMPLES = 1_000_000

_EXAMPLES_PER_SHARD = 2000
_MODEL_SCHEMA = "ngram int, weights array<double>"


@dataclass(frozen=True)
class HashedNgramFeatures:
    """Hashes n-grams of up to ``ngram`` words into ``slots`` features. An extra, final weight is the intercept."""

    ngram: int = 2
    slots: int = 2**18

    def of(self, words: WordBatch) -> np.ndarray:
        """Return the feature indices of the n-grams ending at each word, with one column per word."""
        ngram_hashes = []
        for tokens in (words.hashes(), _encode_word_shapes(words)):
            lagged_tokens = [words.earlier(tokens, lag) for lag in range(self.ngram)]
            ngram_hashes += [
                combine_hashes(lagged_tokens[:length])
                for length in range(1, self.ngram + 1)
            ]
        return (np.array(ngram_hashes) % np.uint64(self.slots)).view(np.int64)

    def vectors(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text as a sparse vector of distinct feature indices and their values."""
        for words in split_words(texts):
            indices_by_word = self.of(words)
            for start, end in pairwise(words.offsets):
                indices, counts = np.unique(
                    indices_by_word[:, start:end], return_counts=True
                )
                yield np.append(indices, self.slots), np.append(
                    counts / max(1, end - start), 1.0
                )


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal (McMahan et al., 2013), with a per-weight learning rate of ``alpha / (beta + sqrt(n))``.

    The state has two rows: ``z``, the adjusted sum of each weight's gradients, and ``n``, the sum of their squares.
    """

    alpha: float = 2.0
    beta: float = 0.05
    l1: float = 0.001
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        z, n = state
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )

    def learn(
        self, state: np.ndarray, indices: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update ``state`` in place with one example."""
        z, n = active_state = state[:, indices]
        weights = self.weights(active_state)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_n = n + gradient**2
        state[:, indices] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights,
            new_n,
        )


@dataclass(frozen=True)
class QualityModel:
    features: HashedNgramFeatures
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the sigmoid of each text's sparse dot product with the weights."""
        margins = [np.empty(0)]
        for words in split_words(texts):
            word_scores = self.weights[self.features.of(words)].sum(axis=0)
            sums = np.bincount(
                np.repeat(np.arange(len(words.counts)), words.counts),
                word_scores,
                len(words.counts),
            )
            margins.append(sums / np.maximum(words.counts, 1) + self.weights[-1])
        return pa.array(_sigmoid(np.concatenate(margins)))


@clears_checkpoints
def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    epochs: int = 3,
    features: HashedNgramFeatures = HashedNgramFeatures(),
    optimiser: FtrlOptimizer = FtrlOptimizer(),
) -> QualityModel:
    """Train on the full ``text`` of ``docs``, using ``labels``: rows of ``doc_id`` and a ``label`` of 0 or 1.

    At most ``max_examples`` labels are sampled, by a hash of the id and label, and split into shards
    of about 2,000. In each epoch, every shard runs online updates starting from the shared state,
    and Spark averages the resulting states. The result does not depend on input partitioning.

    Other label values, null ids and labels with no matching document are ignored. Duplicate rows count
    once, and a document with conflicting labels contributes both. With no examples, every score is 0.5.
    """
    if not 0 < max_examples <= MAX_EXAMPLES:
        raise ValueError(f"max_examples must be from 1 to {MAX_EXAMPLES}")
    valid_labels = (
        labels.filter(col("label").isin(0, 1))
        .select("doc_id", col("label").cast("int"))
        .distinct()
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id"
    ).withColumn("draw", xxhash64("doc_id", "label"))
    sampled_labels = store(matched_labels.orderBy("draw").limit(max_examples))
    num_shards = max(1, math.ceil(sampled_labels.rows / _EXAMPLES_PER_SHARD))
    examples = checkpoint(
        docs.select("doc_id", col("text").cast("string"))
        .join(broadcast(sampled_labels.frame), "doc_id")
        .select(pmod("draw", lit(num_shards)).alias("shard"), "draw", "label", "text")
        .distinct()
        .repartitionByRange(num_shards, "shard")
        .sortWithinPartitions("shard", "draw", "text")
    )
    state = np.zeros((2, features.slots + 1))
    for _ in range(epochs):
        state = state + _train_epoch(examples, state, features, optimiser) / num_shards
    return QualityModel(features, optimiser.weights(state))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1 given the full ``text``, and ``predicted``: 1 if ``score >= 0.5``, else 0.

    A text that is null or has no words is scored by the intercept alone. Scoring needs no shuffle,
    and identical texts get identical scores. Existing columns with the output names are overwritten.
    """
    scored = docs.withColumn("score", _score_column(model))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` whose text scores at least ``min_score``, with the schema unchanged."""
    return docs.filter(_score_column(model) >= min_score)


def save_quality_model(spark: SparkSession, model: QualityModel, path: str) -> None:
    publish_table(
        create_small_dataframe(
            spark, [(model.features.ngram, model.weights)], _MODEL_SCHEMA
        ),
        path,
    )


def load_quality_model(spark: SparkSession, path: str) -> QualityModel:
    ngram, weights = spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
    return QualityModel(HashedNgramFeatures(ngram, len(weights) - 1), np.array(weights))


def _score_column(model: QualityModel) -> Column:
    def score(texts: pa.Array) -> pa.Array:
        return model.probabilities(texts)

    return arrow_udf(score, "double")(col("text").cast("string"))


def _train_epoch(
    examples: DataFrame,
    initial_state: np.ndarray,
    features: HashedNgramFeatures,
    optimiser: FtrlOptimizer,
) -> np.ndarray:
    """Run one training pass over each shard and return the sum of the per-shard state deltas."""

    def iter_examples(batch: pa.RecordBatch) -> Iterator[tuple]:
        return zip(
            batch["shard"].tolist(),
            batch["label"].tolist(),
            features.vectors(batch["text"]),
            strict=True,
        )

    def compute_shard_deltas(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, shard_examples in groupby(
            chain.from_iterable(map(iter_examples, batches)), itemgetter(0)
        ):
            state = initial_state.copy()
            for _, label, vector in shard_examples:
                optimiser.learn(state, *vector, label)
            indices = np.flatnonzero((state != initial_state).any(axis=0))
            yield pa.record_batch(
                [indices, *(state - initial_state)[:, indices]],
                names=["slot", "z", "n"],
            )

    shard_deltas = examples.mapInArrow(
        compute_shard_deltas, "slot long, z double, n double"
    )
    indices, *sums = (
        shard_deltas.groupBy("slot").agg(F.sum("z"), F.sum("n")).toArrow().columns
    )
    total_delta = np.zeros_like(initial_state)
    total_delta[:, indices.to_numpy()] = [column.to_numpy() for column in sums]
    return total_delta


def _encode_word_shapes(words: WordBatch) -> np.ndarray:
    """Encode each word's shape as a positive integer, from its last character (unless alphanumeric) and four flags."""
    vocabulary = words.vocabulary
    last_chars = pc.utf8_slice_codeunits(vocabulary, -1).dictionary_encode()
    suffix_codes = np.array(
        [
            1 if char.isalnum() or not char else 2 + ord(char)
            for char in last_chars.dictionary.tolist()
        ],
        np.uint64,
    )
    shapes = suffix_codes[last_chars.indices.to_numpy()]
    for predicate in (pc.utf8_is_upper, pc.utf8_is_lower, pc.utf8_is_alpha):
        shapes = 2 * shapes + predicate(vocabulary).to_numpy(zero_copy_only=False)
    return 2 * shapes[words.codes] + (
        words.earlier(words.codes + 1, 1) == words.codes + 1
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2
