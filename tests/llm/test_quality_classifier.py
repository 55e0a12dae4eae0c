import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from ranksmith.llm.quality_classifier import (
    HashedNgramFeatures,
    FtrlOptimizer,
    QualityModel,
    drop_low_quality,
    fit_quality_model,
    load_quality_model,
    save_quality_model,
    score_quality,
)
from ranksmith.llm.queries import train_on_quality_labels, quality_scores
from ranksmith.llm.tables import read_table
from tests.llm.support import (
    documents,
    collect_records,
    read_table_records,
    add_conflicting_columns,
)
from tests.support import collect_as_dict, frame

LABELS_SCHEMA = "doc_id bigint, label int"


def test_ftrl_update_matches_hand_computed_values():
    optimizer = FtrlOptimizer(alpha=1, beta=1, l1=0.1, l2=0.5)
    state = np.zeros((2, 3))
    optimizer.learn(state, np.array([0, 2]), np.array([1.0, 0.1]), 1)
    assert optimizer.weights(state) == pytest.approx([(0.5 - 0.1) / (1.5 + 0.5), 0, 0])
    optimizer.learn(state, np.array([0]), np.array([1.0]), 0)
    assert state[:, 0] == pytest.approx([0.001198, 0.552317], abs=1e-6)


def test_probabilities_match_sigmoid_of_training_vector_dot_products():
    features = HashedNgramFeatures(ngram=3, slots=64)
    model = QualityModel(features, np.random.default_rng(1).normal(size=65))
    texts = pa.array([None, "a", "", "a a a b!", "É é\n😀", "word " * 500_000, " "])
    margins = np.array(
        [model.weights[indices] @ values for indices, values in features.vectors(texts)]
    )
    assert model.probabilities(texts).tolist() == pytest.approx(
        1 / (1 + np.exp(-margins))
    )
    assert (
        model.probabilities(texts[3:4]).tolist()
        == model.probabilities(texts).tolist()[3:4]
    )


def test_learns_word_order_across_shards(spark):
    rng = random.Random(11)
    phrases = [["down up", "out in"], ["up down", "in out"]]
    rows = [
        (
            doc_id,
            " ".join(
                f"{rng.choice(phrases[doc_id % 2])} n{rng.randrange(50)}"
                for _ in range(5)
            ),
        )
        for doc_id in range(5000)
    ]
    docs = documents(spark, rows)
    model = fit_quality_model(
        docs,
        frame(spark, LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(4500)]),
        max_examples=4200,
    )
    predictions = collect_as_dict(
        score_quality(docs.filter("doc_id >= 4500"), model).select(
            "doc_id", "predicted"
        )
    )
    assert (
        sum(predicted == doc_id % 2 for doc_id, predicted in predictions.items()) >= 495
    )


def test_reloaded_model_scores_edge_case_rows(spark, tmp_path):
    rows = [
        (1, "fine words here."),
        (1, "fine words here."),
        (2, "$$ ## $$"),
        (3, None),
        (4, ""),
        (None, "$$ ## $$"),
    ]
    docs = add_conflicting_columns(documents(spark, rows), "label", "shard", "score")
    labels = frame(
        spark,
        LABELS_SCHEMA,
        [(1, 1), (1, 1), (2, 0), (3, 1), (3, 0), (4, None), (4, 7), (None, 1), (9, 1)],
    )
    save_quality_model(
        spark,
        fit_quality_model(docs, labels, features=HashedNgramFeatures(slots=512)),
        str(tmp_path / "model"),
    )
    model = load_quality_model(spark, str(tmp_path / "model"))
    scores = {
        row["doc_id"]: row["score"]
        for row in collect_records(score_quality(docs, model))
    }
    assert (
        scores[2] == scores[None] < 0.5 < scores[1] and 0 < scores[3] == scores[4] < 1
    )
    assert drop_low_quality(docs, model).columns == docs.columns


def test_empty_training_set_scores_one_half(spark):
    model = fit_quality_model(documents(spark, []), frame(spark, LABELS_SCHEMA, []))
    assert score_quality(documents(spark, [(1, "any text")]), model).first()[2:] == (
        0.5,
        1,
    )
    assert score_quality(documents(spark, []), model).count() == 0


def test_query_is_accurate_on_held_out_set_without_label_leakage(spark, corpus_dir):
    scored = {
        row["doc_id"]: row for row in collect_records(quality_scores(spark, corpus_dir))
    }
    held_out_ids = [
        doc_id for doc_id in scored if zlib.crc32(str(doc_id).encode()) % 3 == 1
    ]
    assert held_out_ids == [doc_id for doc_id, row in scored.items() if row["held_out"]]
    held_out_labels = [
        label
        for label in read_table_records(corpus_dir, "labels")
        if scored[label["doc_id"]]["held_out"]
    ]
    for quality in (0, 1):
        is_correct = [
            scored[label["doc_id"]]["predicted"] == quality
            for label in held_out_labels
            if label["quality"] == quality
        ]
        assert np.mean(is_correct) >= 0.9

    flipped_quality = when(
        col("doc_id").isin(held_out_ids), 1 - col("quality")
    ).otherwise(col("quality"))
    docs = read_table(spark, corpus_dir, "documents").repartition(5)
    model = train_on_quality_labels(
        docs,
        read_table(spark, corpus_dir, "labels").withColumn("quality", flipped_quality),
    )
    retrained_scores = collect_as_dict(
        score_quality(docs, model).select("doc_id", "score")
    )
    assert retrained_scores == pytest.approx(
        {doc_id: row["score"] for doc_id, row in scored.items()}
    )
