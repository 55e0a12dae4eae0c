"""DuckDB reference SQL for :mod:`ranksmith.plans.regression`."""

NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
TERM_NAME_COLUMN = "CASE WHEN i = 0 THEN 'intercept' ELSE 'x' || i END AS term"


def build_split_expr(key_col: str) -> str:
    return f"CASE WHEN md5('split:' || {key_col}) < 'b3333333' THEN 'train' ELSE 'test' END"


def build_least_squares_ctes(source_sql: str) -> str:
    """Build the ``spread``, ``swept`` and ``fits`` CTEs from a query returning (problem, [y, x1, ...], penalty) rows.

    The sweep operator is applied to the covariance matrix one feature at a time. Row and column 0 hold the response.
    """
    return f"""
    points (problem, vals, penalty) AS ({source_sql}),
    spread AS (
        SELECT problem, i, j, count(*) AS n, max(len(vals)) - 1 AS p, avg(vals[i + 1]) AS mean,
               min(vals[i + 1]) < max(vals[i + 1]) AS varies, max(penalty) AS penalty,
               covar_pop(vals[i + 1], vals[j + 1]) AS covariance
        FROM (SELECT *, unnest(range(len(vals))) AS j FROM (SELECT *, unnest(range(len(vals))) AS i FROM points))
        GROUP BY problem, i, j
    ),
    sweeps (problem, done, i, j, v, singular) AS (
        SELECT problem, 0, i, j, covariance + CASE WHEN i = j AND i > 0 THEN penalty ELSE 0 END, false FROM spread
        UNION ALL
        SELECT cell.problem, cell.done + 1, cell.i, cell.j,
               CASE WHEN cell.i = hinge.i AND cell.j = hinge.i THEN -1 / hinge.v
                    WHEN cell.i = hinge.i OR cell.j = hinge.i THEN cell.v / hinge.v
                    ELSE cell.v - across.v * down.v / hinge.v END,
               cell.singular OR (penalty = 0 AND (NOT varies OR hinge.v < 1e-9 * covariance))
        FROM sweeps AS cell
        JOIN sweeps AS hinge ON hinge.problem = cell.problem AND hinge.i = cell.done + 1 AND hinge.j = hinge.i
        JOIN sweeps AS across ON across.problem = cell.problem AND across.i = cell.i AND across.j = hinge.i
        JOIN sweeps AS down ON down.problem = cell.problem AND down.i = hinge.i AND down.j = cell.j
        JOIN spread ON spread.problem = cell.problem AND spread.i = hinge.i AND spread.j = hinge.i
    ),
    swept AS (FROM sweeps JOIN spread USING (problem, i, j) WHERE done = p),
    fits AS (
        SELECT problem, i::INT AS i, n, singular,
               CASE WHEN singular THEN NULL WHEN i > 0 THEN v
                    ELSE mean - sum(v * mean) FILTER (i > 0) OVER (PARTITION BY problem) END AS coefficient
        FROM swept WHERE j = 0
    )"""


_XY_LINES_CTES = f"""
split_lines AS (
    SELECT dataset, [trim(field, E' \\t\\r') FOR field IN string_split(line, ',')] AS fields
    FROM xy_lines WHERE trim(line, E' \\t\\r') <> ''
),
numeric_lines AS (
    SELECT dataset, [TRY_CAST(field AS DOUBLE) FOR field IN fields] AS vals FROM split_lines
    WHERE len(fields) >= 2 AND list_bool_and(
        [regexp_full_match(field, '{NUMBER_PATTERN}') AND coalesce(isfinite(TRY_CAST(field AS DOUBLE)), false)
         FOR field IN fields]
    )
),
widths AS (
    SELECT dataset, len(vals) AS width FROM numeric_lines GROUP BY dataset, width
    QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY count(*) DESC, width) = 1
),
accepted AS (SELECT dataset, vals FROM numeric_lines JOIN widths USING (dataset) WHERE len(vals) = width),
field_values AS (SELECT *, (generate_subscripts(vals, 1) - 1)::INT AS i, unnest(vals) AS value FROM accepted)"""

VALID_OBSERVATIONS_CTE = """
usable AS (
    SELECT *, [y, x1, x2, x3, x4, x5, x6] AS vals, [1, x1, x2, x3, x4, x5, x6] AS design FROM observations
    WHERE isfinite(y) AND isfinite(x1) AND isfinite(x2) AND isfinite(x3)
      AND isfinite(x4) AND isfinite(x5) AND isfinite(x6)
)"""

_GLOBAL_FIT_CTES = f"{VALID_OBSERVATIONS_CTE}, {build_least_squares_ctes('SELECT 0, vals, 0 FROM usable')}"
_MODELS_CTE = """
models AS (SELECT problem, list(coefficient ORDER BY i) AS weights FROM fits WHERE NOT singular GROUP BY problem)"""
_PREDICTION_EXPR = "list_dot_product(design, (SELECT weights FROM models))"

FIELD_PROFILES = f"""
WITH {_XY_LINES_CTES}
SELECT dataset, i, count(*) AS n_accepted,
       (SELECT count(*) FROM split_lines WHERE dataset = field_values.dataset) - count(*) AS n_rejected,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM field_values GROUP BY dataset, i
"""

NORMAL_EQUATIONS = f"""
WITH {_XY_LINES_CTES},
cells AS (SELECT *, if(i = 0, 1, value) AS xi, unnest(range(len(vals)))::INT AS j FROM field_values)
SELECT dataset, i, j, sum(xi * if(j = 0, 1, vals[j + 1])) AS gram, sum(xi * vals[1]) AS moment FROM cells GROUP BY ALL
"""

DATASET_COEFFICIENTS = f"""
WITH RECURSIVE {_XY_LINES_CTES}, {build_least_squares_ctes("SELECT dataset, vals, 0 FROM accepted")}
SELECT problem AS dataset, i, n, singular, coefficient FROM fits
"""

FIT_SUMMARY = f"""
WITH RECURSIVE {_GLOBAL_FIT_CTES},
leverages AS (
    SELECT i, -v AS leverage FROM swept WHERE i = j AND i > 0
    UNION ALL
    SELECT 0, 1 - sum(swept.v * swept.mean * spread.mean)
    FROM swept JOIN spread ON spread.i = swept.j AND spread.j = 0 WHERE swept.i > 0 AND swept.j > 0
),
residual AS (
    SELECT problem, v AS mean_square, CASE WHEN varies THEN covariance END AS total FROM swept WHERE i = 0 AND j = 0
)
SELECT {TERM_NAME_COLUMN}, coefficient, sqrt(mean_square / nullif(n - 7, 0) * leverage) AS std_error, n,
       sqrt(mean_square) AS rmse, 1 - mean_square / total AS r_squared
FROM fits JOIN leverages USING (i) JOIN residual USING (problem)
"""

SERIES_COEFFICIENTS = f"""
WITH RECURSIVE {VALID_OBSERVATIONS_CTE}, {build_least_squares_ctes("SELECT series_id, vals, 0 FROM usable WHERE series_id IS NOT NULL")}
SELECT problem AS series_id, {TERM_NAME_COLUMN}, n, singular, coefficient FROM fits
"""

SCORED_OBSERVATIONS = f"""
WITH RECURSIVE {_GLOBAL_FIT_CTES}, {_MODELS_CTE},
predictions AS (
    SELECT obs_id, {_PREDICTION_EXPR} AS prediction
    FROM (SELECT obs_id, [x FOR x IN [1, x1, x2, x3, x4, x5, x6] IF isfinite(x)] AS design FROM observations)
    WHERE len(design) = 7
)
SELECT obs_id, prediction,
       CASE WHEN isfinite(y)
            THEN abs(y - prediction) > 3 * (SELECT sqrt(v) FROM swept WHERE i = 0 AND j = 0) END AS is_outlier
FROM observations LEFT JOIN predictions USING (obs_id)
"""

HOLDOUT_ERRORS = f"""
WITH RECURSIVE {VALID_OBSERVATIONS_CTE}, sided AS (SELECT *, {build_split_expr("obs_id")} AS side FROM usable),
{build_least_squares_ctes("SELECT 0, vals, 0 FROM sided WHERE side = 'train'")}, {_MODELS_CTE}
SELECT side, count(*) AS n, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
       CASE WHEN min(y) < max(y) THEN 1 - avg(miss * miss) / var_pop(y) END AS r_squared
FROM (SELECT side, y, y - {_PREDICTION_EXPR} AS miss FROM sided) GROUP BY side
"""

RIDGE_ERRORS = f"""
WITH RECURSIVE {VALID_OBSERVATIONS_CTE}, folded AS (SELECT *, ((obs_id % 5 + 5) % 5)::INT AS fold FROM usable),
trials AS (
    SELECT *, fold || '/' || penalty AS problem
    FROM (SELECT fold, unnest([0, 0.001, 0.01, 0.1, 1])::DOUBLE AS penalty FROM (SELECT DISTINCT fold FROM folded))
),
{build_least_squares_ctes("SELECT problem, vals, penalty FROM folded JOIN trials ON folded.fold <> trials.fold")}, {_MODELS_CTE}
SELECT penalty, fold, count(*) AS n_test, sqrt(avg((y - list_dot_product(design, weights)) ** 2)) AS rmse
FROM folded JOIN trials USING (fold) LEFT JOIN models USING (problem) GROUP BY ALL
"""

COLLINEARITY = f"""
WITH RECURSIVE {_GLOBAL_FIT_CTES},
own AS (
    SELECT i, CASE WHEN varies THEN covariance END AS variance, CASE WHEN NOT singular THEN -v END AS inverse
    FROM swept WHERE i = j
),
pairs AS (SELECT i, unnest(range(1, 7)) AS j FROM range(1, 7) AS features (i))
SELECT 'x' || pairs.i AS feature, 'x' || pairs.j AS other_feature,
       covariance / sqrt(own.variance * other.variance) AS correlation, own.variance * own.inverse AS inflation
FROM pairs LEFT JOIN spread USING (i, j) LEFT JOIN own USING (i) LEFT JOIN own AS other ON other.i = pairs.j
WHERE pairs.i <> pairs.j
"""
