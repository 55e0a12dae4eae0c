"""Tests for the shuffle volume of latent semantic analysis (LSA)."""

import random

import numpy as np
import pytest

from ranksmith.operators.text.concepts import fit_lsa
from tests.support import measure_shuffle_bytes
from tests.test_text_learning import build_vectors_and_dense_corpus


def test_total_shuffle_is_less_than_one_vector_per_rare_term(spark):
    rng = random.Random(6)

    def generate_text(subject):
        return " ".join(
            [f"s{subject}x{word}" for word in range(60)]
            + [f"w{n}" for n in rng.sample(range(20000), 400)]
        )

    vectors, dense = build_vectors_and_dense_corpus(
        spark, {str(doc): generate_text(doc % 3) for doc in range(60)}
    )
    models = []
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: models.append(fit_lsa(vectors, rank=3)))
        < 88 * len(dense.column)
    )
    assert models[0].strengths == pytest.approx(
        np.linalg.svd(dense.matrix, compute_uv=False)[:3], rel=0.005
    )
