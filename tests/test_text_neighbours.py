"""Tests for shuffle volume and vector chunking in nearest-neighbour search."""

import random

import pytest
from pyspark.sql.functions import xxhash64

from ranksmith.operators.common import keys
from ranksmith.operators.text.neighbours import find_similar_documents
from ranksmith.runtime.session import session_settings
from tests.support import collect_rows, measure_shuffle_bytes
from tests.test_text_learning import (
    build_vectors_and_dense_corpus,
    validate_and_sum_neighbour_cosines,
)


def test_total_shuffle_bytes_per_entry_are_bounded(spark):
    rng = random.Random(4)
    texts = {
        str(doc): " ".join(f"w{word}" for word in rng.sample(range(3000), 400))
        for doc in range(200)
    }
    vectors, _ = build_vectors_and_dense_corpus(spark, texts)
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: find_similar_documents(vectors).count())
        < 100 * 200 * 400
    )


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_chunked_vectors_produce_exact_cosine_similarities(
    spark, monkeypatch, hashes_collide
):
    if hashes_collide:
        monkeypatch.setattr(keys, "_hashed", lambda name: xxhash64(name) % 2)
    rng = random.Random(5)
    texts = {
        str(n_terms): "".join(
            f"w{word} " * rng.choice([1, 1, 1, 2, 8, 9, 65])
            for word in rng.sample(range(2000), n_terms)
        )
        for n_terms in (1, 4, 30, 200, 1500, 2000)
    }
    vectors, dense = build_vectors_and_dense_corpus(spark, texts | {"hermit": "alone"})
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 20}):
        actual, exact = validate_and_sum_neighbour_cosines(
            collect_rows(find_similar_documents(vectors)), dense
        )
    assert actual == pytest.approx(exact)
