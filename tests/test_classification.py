"""Tests for feature encoding, classifiers and wage statistics on hand-written application records."""

import bisect
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.sql.functions import exp, lit

from ranksmith.errors import SingleClassError
from ranksmith.operators.classification import bayes, evaluation, features
from ranksmith.operators.classification.wages import wage_quantiles
from ranksmith.plans import classification, classification_sql
from ranksmith.sources.model_store import load_bayes_model, save_bayes_model
from tests.support import (
    collect_as_dict,
    assert_same_rows,
    frame,
    collect_rows,
    run_sql,
)

SCHEMA = "id int, status string, soc string, wage double, state string"
APPLICATIONS = [
    (1, "CERTIFIED", "eng", 99999, "CA"),
    (2, "CERTIFIED", "eng", 100000, "CA"),
    (3, "CERTIFIED-WITHDRAWN", "law", 180000, "NY"),
    (4, "DENIED", "law", 50000, "NY"),
    (5, "WITHDRAWN", "eng", 179999, "NY"),
    (6, "CERTIFIED", "unpaid", None, "TX"),
]


@pytest.fixture
def cases(spark):
    return features.to_cases(frame(spark, SCHEMA, APPLICATIONS)).withColumn(
        "side", lit("train")
    )


def compute_training_counts(cases):
    return bayes.count_training_cells(features.count_cells(cases, "side"))


def test_derives_labels_and_wage_buckets(cases):
    assert_same_rows(
        cases.select("id", "label", "bucket"),
        [(1, 1, 0), (2, 1, 1), (3, 1, 2), (4, 0, 0), (5, 0, 1)],
    )


def test_one_hot_vectors_have_one_block_per_feature(cases, any_plans):
    encoded = (
        features.encode_features(cases, features.build_category_dictionary(cases))
        .orderBy("id")
        .collect()
    )
    assert [row.features.toArray().tolist() for row in encoded] == [
        [1, 0, 0, 1, 0, 1, 0],
        [0, 1, 0, 1, 0, 1, 0],
        [0, 0, 1, 0, 1, 0, 1],
        [1, 0, 0, 0, 1, 0, 1],
        [0, 1, 0, 1, 0, 0, 1],
    ]


def test_unused_buckets_keep_their_index_and_unknown_categories_are_not_encoded(cases):
    dictionary = features.build_category_dictionary(cases.filter("id = 1"))
    row = features.encode_features(cases.filter("id = 5"), dictionary).first()
    assert (row.width, row.bucket_pos, row.soc_pos, row.state_pos) == (5, 1, 3, None)
    assert row.features.toArray().tolist() == [0, 1, 0, 1, 0]


def test_mllib_can_fit_and_score_vectors_in_the_same_session(cases):
    vectors = features.encode_features(cases, features.build_category_dictionary(cases))
    scored = (
        LogisticRegression(maxIter=3, regParam=0.01).fit(vectors).transform(vectors)
    )
    assert all(
        label == prediction
        for label, prediction in collect_rows(scored.select("label", "prediction"))
    )


def test_presence_and_multinomial_models_disagree_on_borderline_case(cases):
    counts = compute_training_counts(cases)
    presence_predictions = bayes.fit_presence_nb(counts).predict(cases)
    assert_same_rows(
        presence_predictions.select(
            "id", exp("log_score_1"), exp("log_score_0"), "prediction"
        ),
        [
            (1, 0.0864, 0.025, 1),
            (2, 0.0864, 0.025, 1),
            (3, 0.0384, 0.0375, 1),
            (4, 0.0384, 0.075, 0),
            (5, 0.0576, 0.075, 0),
        ],
    )
    multinomial_predictions = bayes.fit_multinomial_nb(counts).predict(cases)
    assert collect_as_dict(multinomial_predictions.select("id", "prediction")) == {
        1: 1,
        2: 1,
        3: 0,
        4: 0,
        5: 0,
    }
    assert collect_rows(evaluation.accuracy(multinomial_predictions)) == [(5, 4, 0.8)]


def test_ties_predict_one_for_presence_and_zero_for_multinomial(cases):
    tied_cases = cases.filter("id = 1").union(
        cases.filter("id = 1").withColumn("label", lit(0))
    )
    counts = compute_training_counts(tied_cases)
    assert bayes.fit_presence_nb(counts).predict(tied_cases).first().prediction == 1
    assert bayes.fit_multinomial_nb(counts).predict(tied_cases).first().prediction == 0


@pytest.mark.parametrize("smoothing", [1.0, 0.3])
def test_multinomial_model_matches_mllib(cases, smoothing):
    expected = NaiveBayes(smoothing=smoothing).fit(
        features.encode_features(cases, features.build_category_dictionary(cases))
    )
    model = bayes.fit_multinomial_nb(compute_training_counts(cases), smoothing)
    assert model.priors == pytest.approx(np.exp(expected.pi.toArray()))
    likelihoods = [row[-1] for row in sorted(collect_rows(model.table()))]
    assert likelihoods == pytest.approx(np.exp(expected.theta.toArray()).ravel())


@pytest.mark.parametrize("fit", [bayes.fit_presence_nb, bayes.fit_multinomial_nb])
def test_training_on_single_class_raises(cases, fit):
    with pytest.raises(SingleClassError, match="0 cases of 0 and 3 of 1"):
        fit(compute_training_counts(cases.filter("label = 1")))


def test_empty_test_set_returns_null_metrics(cases):
    assert_same_rows(
        evaluation.compare_classifiers(cases),
        [(model, 5, 0, 0, None) for model in evaluation.MODELS],
    )
    assert_same_rows(
        evaluation.compute_ranking_metrics(cases),
        [(model, 0, 0, None, None) for model in evaluation.MODELS],
    )
    expected = [
        (model, 0, 0, 0, 0, None, None, None)
        for model in (*evaluation.MODELS, "majority")
    ]
    assert_same_rows(evaluation.compute_confusion_metrics(cases), expected)


def test_reloaded_model_matches_original_and_skips_unknown_categories(
    spark, cases, tmp_path
):
    model = bayes.fit_presence_nb(compute_training_counts(cases))
    save_bayes_model(model, str(tmp_path / "model"))
    loaded = load_bayes_model(spark, str(tmp_path / "model"))
    assert_same_rows(loaded.predict(cases), model.predict(cases))
    unseen_case = loaded.predict(
        features.to_cases(frame(spark, SCHEMA, [(9, None, "CA", 1, None)]))
    ).first()
    assert (unseen_case.n_unknown, math.exp(unseen_case.log_score_1)) == (
        2,
        pytest.approx(3 / 5 * 2 / 5),
    )


def predict_with_newton_logistic(data_dir):
    split_by_id = dict(run_sql(data_dir, classification_sql.SPLIT_ASSIGNMENTS)[1])
    table = np.array(run_sql(data_dir, classification_sql.ONE_HOT_POSITIONS)[1])
    ids = table[:, 0]
    labels = table[:, 1]
    num_features = table[0, 2]
    design_matrix = np.zeros((len(ids), num_features + 1))
    np.put_along_axis(design_matrix, table[:, 3:], 1, axis=1)
    design_matrix[:, -1] = 1
    train_mask = np.array([split_by_id[case_id] == "train" for case_id in ids])
    x = design_matrix[train_mask]
    y = labels[train_mask]
    weights = np.zeros(num_features + 1)
    ridge = np.diag([0.001] * num_features + [0])
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            (x.T * p * (1 - p)) @ x / len(y) + ridge,
            x.T @ (p - y) / len(y) + ridge @ weights,
        )
    return dict(
        zip(
            ids[~train_mask].tolist(),
            1 / (1 + np.exp(-design_matrix[~train_mask] @ weights)),
            strict=True,
        )
    )


def test_logistic_probabilities_match_reference_on_edge_case_tables(
    spark, awkward_dir, any_plans
):
    result = collect_as_dict(
        classification.logistic_baseline(spark, awkward_dir).drop("label")
    )
    assert result == pytest.approx(predict_with_newton_logistic(awkward_dir), rel=0.005)


def test_logistic_probabilities_match_reference_on_sample_tables(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    result = collect_as_dict(
        classification.logistic_baseline(spark, data_dir).drop("label")
    )
    assert result == pytest.approx(predict_with_newton_logistic(data_dir), rel=0.005)


def test_logistic_regression_requires_both_classes(spark, empty_dir):
    with pytest.raises(SingleClassError):
        classification.logistic_baseline(spark, empty_dir)


def test_wage_quantiles_are_within_rank_error_tolerance(spark):
    rng = random.Random(6)
    rows = [
        (
            rng.choice(["a", "a", "a", "A", "", None]),
            round(rng.lognormvariate(11, 1), -1),
        )
        for _ in range(30_000)
    ]
    rows += [("one", -5.0), ("two", 1.0), ("two", 1.0)]
    groups = defaultdict(list)
    for soc, wage in sorted(rows, key=lambda row: row[1]):
        groups[False, soc or ""].append(wage)
        groups[True, ""].append(wage)

    invalid_rows = [("a", None), ("none", float("nan")), ("a", float("inf"))]
    result = sorted(
        collect_rows(
            wage_quantiles(frame(spark, "soc string, wage double", rows + invalid_rows))
        )
    )
    assert [row[:3] for row in result] == [
        (*group, pct) for group in sorted(groups) for pct in (10, 25, 50, 75, 90, 99)
    ]
    for is_total, soc, pct, n, wage in result:
        wages = groups[is_total, soc]
        rank_tolerance = 0.005 * n + 1
        min_rank = bisect.bisect_left(wages, wage) + 1
        max_rank = bisect.bisect_right(wages, wage)
        assert n == len(wages) and min_rank <= max_rank
        assert min_rank - rank_tolerance <= pct * n / 100 <= max_rank + rank_tolerance
