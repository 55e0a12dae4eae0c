"""Tests for the regression operators against dense NumPy reference solutions."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from ranksmith.errors import ConvergenceError, SingularFitError
from ranksmith.operators.classification.wages import expected_log_wages
from ranksmith.operators.regression import diagnostics
from ranksmith.operators.regression.gram import (
    compute_gram_matrix,
    compute_moment_vector,
)
from ranksmith.operators.regression.huber import fit_huber
from ranksmith.operators.regression.least_squares import (
    build_design_rows,
    fit_groups,
    fit_ols,
)
from ranksmith.plans import regression, regression_sql
from ranksmith.sources.model_store import load_linear_model, save_linear_model
from tests.support import assert_same_rows, frame, collect_rows, run_sql

SCHEMA = "y double, x1 double, x2 double"
FEATURES = ["x1", "x2"]
PLANE_ROWS = [(1, 0, 0), (3, 1, 0), (-2, 0, 1), (0, 1, 1), (2, 2, 1)]
INVALID_ROWS = [(None, 1, 1), (1, float("nan"), 1), (1, 1, float("inf"))]


def with_intercept(features):
    return np.column_stack([np.ones(len(features)), features])


def assert_minimises_huber_loss(result, data):
    design = with_intercept(data[:, 1:])
    y = data[:, 0]
    coefficients = np.zeros(design.shape[1])
    for _ in range(500):
        weights = np.sqrt(2 / np.maximum(np.abs(y - design @ coefficients), 2))
        coefficients = np.linalg.lstsq(design * weights[:, None], y * weights)[0]
    abs_residuals = np.abs(y - design @ coefficients)
    loss = float(
        np.mean(
            np.where(abs_residuals <= 2, abs_residuals**2 / 2, 2 * (abs_residuals - 1))
        )
    )
    expected = [
        (f"x{i}" if i else "intercept", value, len(y), loss)
        for i, value in enumerate(coefficients.tolist())
    ]
    assert_same_rows(result, expected, tolerance=1e-7)


def assert_fits_one_hot_least_squares(result, wage_rows):
    socs, states, wages = zip(*wage_rows, strict=True)
    design = np.hstack(
        [np.array(values)[:, None] == np.unique(values) for values in (socs, states)]
    ).astype(float)
    log_wages = np.log(wages)
    fitted = design @ np.linalg.lstsq(design, log_wages)[0]
    groups = {}
    for i, key in enumerate(zip(socs, states, strict=True)):
        groups.setdefault(key, []).append(i)
    expected = [
        (
            *key,
            len(indices),
            float(log_wages[indices].mean()),
            float(fitted[indices[0]]),
        )
        for key, indices in groups.items()
    ]
    assert_same_rows(result, expected, tolerance=1e-8)


def test_computes_gram_matrix_and_moment_vector(spark):
    design_df = build_design_rows(
        frame(spark, SCHEMA, PLANE_ROWS + INVALID_ROWS), "y", FEATURES
    )
    assert [
        gram for _, _, gram in sorted(collect_rows(compute_gram_matrix(design_df)))
    ] == [5, 4, 3, 4, 6, 3, 3, 3, 3]
    assert sorted(collect_rows(compute_moment_vector(design_df))) == [
        (0, 4),
        (1, 7),
        (2, 0),
    ]


def test_ols_fits_plane_exactly_and_model_round_trips(spark, tmp_path):
    model = fit_ols(frame(spark, SCHEMA, PLANE_ROWS + INVALID_ROWS), "y", FEATURES)
    assert model.coefficients == pytest.approx([1, 2, -3])
    assert model.rmse == pytest.approx(0, abs=1e-14)
    save_linear_model(spark, model, str(tmp_path / "model"))
    assert load_linear_model(spark, str(tmp_path / "model")) == model


def test_ols_matches_mllib(spark):
    df = frame(spark, SCHEMA, np.random.default_rng(1).normal(3, 2, (200, 3)).tolist())
    assembled_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        df
    )
    expected = LinearRegression(labelCol="y", solver="normal").fit(assembled_df)
    assert fit_ols(df, "y", FEATURES).coefficients == pytest.approx(
        [expected.intercept, *expected.coefficients]
    )


def test_ols_is_numerically_stable_with_large_feature_offset(spark):
    rows = [(y, x1 + 1e9, x2 * 1e-9) for y, x1, x2 in PLANE_ROWS]
    assert fit_ols(frame(spark, SCHEMA, rows), "y", FEATURES).coefficients[
        1:
    ] == pytest.approx([2, -3e9], rel=1e-5)


@pytest.mark.parametrize(
    "rows",
    [
        [(y, x1, x1) for y, x1, _ in PLANE_ROWS],
        [(y, x1, 0.1) for y, x1, _ in PLANE_ROWS],
        PLANE_ROWS[1:3],
        INVALID_ROWS,
    ],
    ids=["equal features", "constant feature", "too few rows", "no usable row"],
)
def test_ols_raises_on_singular_design_matrix(spark, rows):
    with pytest.raises(SingularFitError):
        fit_ols(frame(spark, SCHEMA, rows), "y", FEATURES)


def test_undefined_fit_statistics_are_null(spark):
    summary = diagnostics.summarize_fit(
        frame(spark, SCHEMA, [(7, *row[1:]) for row in PLANE_ROWS[:3]]), "y", FEATURES
    )
    assert collect_rows(summary.select("std_error", "r_squared").distinct()) == [
        (None, None)
    ]


def test_fits_groups_independently_with_varying_row_and_feature_counts(
    spark, any_plans
):
    rng = np.random.default_rng(2)
    groups = {
        (name, part): rng.normal(size=(rng.choice([6, 9, 300]), rng.integers(2, 6)))
        for name in ("a", "", None)
        for part in range(6)
    }
    rows = [
        (*key, row[0], row[1:]) for key, data in groups.items() for row in data.tolist()
    ]
    df = frame(
        spark, "name string, part int, y double, x array<double>", rows
    ).repartition(5)
    expected = [
        (*key, i, len(data), False, coefficient)
        for key, data in groups.items()
        for i, coefficient in enumerate(
            np.linalg.lstsq(with_intercept(data[:, 1:]), data[:, 0])[0].tolist()
        )
    ]
    assert_same_rows(fit_groups(df, ["name", "part"]), expected)


@pytest.mark.parametrize(("noise", "spike"), [(1, 0), (1, 1e9), (100, 1e3)])
def test_huber_fit_minimises_loss(spark, noise, spike):
    rng = np.random.default_rng(3)
    features = rng.normal([1000, 0], [5, 0.01], (150, 2))
    y = (
        features @ [2, 300]
        + rng.normal(0, noise, 150)
        + spike * (rng.random(150) < 0.08)
    )
    data = np.column_stack([y, features])
    assert_minimises_huber_loss(
        fit_huber(frame(spark, SCHEMA, data.tolist() + INVALID_ROWS), "y", FEATURES),
        data,
    )


def test_huber_fit_minimises_loss_on_observations_table(spark, data_dir):
    _, rows = run_sql(
        data_dir,
        f"WITH {regression_sql.VALID_OBSERVATIONS_CTE} SELECT vals FROM usable",
    )
    assert_minimises_huber_loss(
        regression.robust_regression(spark, data_dir),
        np.array([vals for (vals,) in rows]),
    )


def test_huber_fit_raises_when_not_converged(spark):
    with pytest.raises(ConvergenceError):
        fit_huber(
            frame(spark, SCHEMA, [*PLANE_ROWS, (500, 1, 2), (0, 3, 3)]),
            "y",
            FEATURES,
            max_passes=1,
        )


def test_wage_effects_match_one_hot_least_squares(spark, any_plans):
    rng = np.random.default_rng(4)
    wage_rows = [
        (
            str(rng.choice(["a", "A", "b", ""])),
            str(rng.choice(["x", "y", ""])),
            rng.uniform(1, 9),
        )
        for _ in range(300)
    ]
    wage_rows += [("island", "far", 5.0), ("island", "off", 7.0), ("only", "one", 2.0)]
    invalid_rows = [
        ("a", "x", wage) for wage in (None, 0.0, -1.0, float("nan"), float("inf"))
    ]
    df = frame(
        spark,
        "soc string, state string, wage double",
        [(soc or None, *rest) for soc, *rest in wage_rows] + invalid_rows,
    )
    assert_fits_one_hot_least_squares(expected_log_wages(df), wage_rows)


def test_wage_effects_match_least_squares_on_applications_table(spark, data_dir):
    _, wage_rows = run_sql(
        data_dir,
        "SELECT coalesce(soc, ''), coalesce(state, ''), wage FROM applications WHERE isfinite(wage) AND wage > 0",
    )
    assert_fits_one_hot_least_squares(
        regression.wage_regression(spark, data_dir), wage_rows
    )


def test_wage_regression_returns_no_rows_for_empty_input(spark, empty_dir):
    assert collect_rows(regression.wage_regression(spark, empty_dir)) == []


def test_wage_effects_match_least_squares_on_sparsely_connected_occupations_and_states(
    spark,
):
    rng = np.random.default_rng(5)
    wage_rows = [
        (f"soc{n}", f"state{n + offset}", rng.uniform(1, 9))
        for n in range(20)
        for offset in range(3)
    ]
    df = frame(spark, "soc string, state string, wage double", wage_rows)
    assert_fits_one_hot_least_squares(expected_log_wages(df), wage_rows)
