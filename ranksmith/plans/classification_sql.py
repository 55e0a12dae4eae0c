"""DuckDB SQL equivalents of the queries in :mod:`ranksmith.plans.classification`."""

from ranksmith.plans.regression_sql import NUMBER_PATTERN, build_split_expr

_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'


def build_cases_sql(applications: str) -> str:
    return f"""
    SELECT * REPLACE (coalesce(soc, '') AS soc, coalesce(state, '') AS state),
           coalesce(status IN ('CERTIFIED', 'CERTIFIED-WITHDRAWN'), false)::INT AS label,
           CASE WHEN wage < 100000 THEN 0 WHEN wage < 180000 THEN 1 ELSE 2 END AS bucket
    FROM {applications} WHERE isfinite(wage)"""


def build_categories_sql(cases: str) -> str:
    """Build a query that unpivots each case into three rows, one per feature."""
    return f"""
    SELECT *, unnest(['bucket', 'soc', 'state']) AS feature, unnest([bucket::VARCHAR, soc, state]) AS category
    FROM {cases}"""


def build_training_ctes(applications: str) -> str:
    """Build the ``cases``, ``dictionary``, ``tallies`` and ``models`` CTEs from applications with ``id`` and ``side``."""
    return f"""
    cases AS MATERIALIZED ({build_cases_sql(applications)}),
    facts AS ({build_categories_sql("cases")}),
    dictionary AS (SELECT feature, category FROM facts UNION SELECT 'bucket', unnest(['0', '1', '2'])),
    tallies AS (
        SELECT label, feature, category, count(side) AS n,
               sum(count(side)) OVER (PARTITION BY feature, label) AS in_class,
               sum(count(side)) OVER (PARTITION BY feature) AS in_all, count(*) OVER (PARTITION BY label) AS width
        FROM (SELECT *, unnest([0, 1]) AS label FROM dictionary)
        LEFT JOIN (FROM facts WHERE side = 'train') USING (label, feature, category)
        GROUP BY label, feature, category
    ),
    models AS (
        SELECT 'presence' AS model, label, feature, category, in_class / nullif(in_all, 0) AS prior,
               (n + 1) / (in_class + 2) AS likelihood
        FROM tallies
        UNION ALL
        SELECT 'multinomial', label, feature, category, (in_class + 1) / (in_all + 2), (n + 1) / (3 * in_class + width)
        FROM tallies
    )"""


def build_prediction_ctes(cases: str) -> str:
    """Build the ``predictions`` CTE, with one row per model and case. ``cases`` must have an ``id`` column."""
    return f"""
    class_scores AS (
        SELECT model, id, asked.label, models.label AS class, (3 - count(*))::INT AS n_unknown,
               ln(any_value(prior)) + sum(ln(likelihood) ORDER BY feature) AS score
        FROM ({build_categories_sql(cases)}) AS asked JOIN models USING (feature, category) GROUP BY ALL
    ),
    predictions AS (
        SELECT model, id, label, n_unknown,
               max(score) FILTER (class = 0) AS log_score_0, max(score) FILTER (class = 1) AS log_score_1,
               log_score_1 - log_score_0 AS margin,
               (CASE WHEN abs(margin) <= 1e-9 THEN model = 'presence' ELSE margin > 0 END)::INT AS prediction
        FROM class_scores GROUP BY model, id, label, n_unknown
    )"""


def _build_validation_ctes(
    period_expr: str, train_period_op: str, alphas: str, skip_unseen: bool
) -> str:
    """Build the ``verdicts`` CTE, predicting each case from the periods where ``train <train_period_op> test`` holds."""
    return f"""
    cases AS (SELECT *, {period_expr} AS period FROM ({build_cases_sql("applications")}) WHERE period IS NOT NULL),
    facts AS ({build_categories_sql("cases")}),
    tallies AS (
        SELECT period, feature, category, count(*) FILTER (label = 0) AS n_0, count(*) FILTER (label = 1) AS n_1
        FROM facts GROUP BY ALL
    ),
    learned AS (
        SELECT tested.period, feature, category, sum(n_0) AS k_0, sum(n_1) AS k_1
        FROM (SELECT DISTINCT period FROM facts) AS tested
        JOIN tallies ON tallies.period {train_period_op} tested.period GROUP BY ALL
    ),
    sizes AS (
        SELECT period, sum(k_0) AS c_0, sum(k_1) AS c_1, unnest({alphas})::DOUBLE AS alpha
        FROM learned WHERE feature = 'bucket' GROUP BY period HAVING c_0 > 0 AND c_1 > 0
    ),
    evidence AS (
        SELECT *, {skip_unseen} AND k_0 IS NULL AND feature <> 'bucket' AS skipped,
               ln((coalesce(k_1, 0) + alpha) / (c_1 + 2 * alpha))
               - ln((coalesce(k_0, 0) + alpha) / (c_0 + 2 * alpha)) AS log_odds
        FROM facts JOIN sizes USING (period) LEFT JOIN learned USING (period, feature, category)
    ),
    verdicts AS (
        SELECT alpha, period, (c_0 + c_1)::BIGINT AS n_train, bool_or(skipped) AS has_unseen,
               (ln(c_1 / c_0) + sum(log_odds) FILTER (NOT skipped) >= -1e-9)::INT = label AS is_right
        FROM evidence GROUP BY alpha, period, case_id, label, c_0, c_1
    )"""


_RECORDS_CTES = f"""
split_lines AS (
    SELECT file_name, line, regexp_full_match(line, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{8,}}') AS is_whole,
           [if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '({_CSV_FIELD_PATTERN}),', 1)] AS fields
    FROM (SELECT file_name, rtrim(line, chr(13)) AS line FROM application_lines)
    WHERE trim(line, E' \\t') <> '' AND NOT starts_with(line, 'CASE_STATUS')
),
records AS (
    SELECT file_name, line, fields[1] AS status, fields[3] AS soc, fields[9] AS state,
           CASE WHEN regexp_full_match(trim(fields[6], E' \\t'), '{NUMBER_PATTERN}')
                THEN TRY_CAST(fields[6] AS DOUBLE) END AS wage,
           CASE WHEN NOT is_whole THEN 'fields' WHEN NOT coalesce(isfinite(wage), false) THEN 'wage' END AS problem
    FROM split_lines
)"""

REGISTER_MODEL_CTES = build_training_ctes(
    f"(SELECT *, case_id AS id, {build_split_expr('case_id')} AS side FROM applications)"
)
UPDATE_PREDICTION_CTES = f"""
{REGISTER_MODEL_CTES}, updates AS (SELECT DISTINCT *, update_id AS id FROM application_updates),
{build_prediction_ctes(f"({build_cases_sql('updates')})")}"""

_HOLDOUT_CTES = build_prediction_ctes("(FROM cases WHERE side = 'test')")
_ACCURACY_COLUMNS = "count(*) FILTER (is_right) AS correct, count(*) FILTER (is_right) / nullif(count(is_right), 0) AS accuracy"
_MODEL_NAMES_SUBQUERY = "(SELECT DISTINCT model FROM models)"

APPLICATION_RECORDS = f"""
WITH {_RECORDS_CTES}
SELECT file_name, status, soc, wage, state, problem FROM records WHERE problem IS NULL
UNION ALL BY NAME
SELECT file_name, problem FROM records WHERE problem IS NOT NULL
"""

MODEL_ACCURACIES = f"""
WITH {_RECORDS_CTES},
{build_training_ctes(f"(SELECT *, row_number() OVER () AS id, {build_split_expr('line')} AS side FROM records WHERE problem IS NULL)")},
{_HOLDOUT_CTES}
SELECT model, (SELECT count(*) FROM cases WHERE side = 'train') AS n_train, count(is_right) AS n_test, {_ACCURACY_COLUMNS}
FROM {_MODEL_NAMES_SUBQUERY} LEFT JOIN (SELECT model, prediction = label AS is_right FROM predictions) USING (model)
GROUP BY model
"""

CASES = f"SELECT case_id, label, bucket, soc, state FROM ({build_cases_sql('applications')})"

CATEGORY_IDS = f"""
WITH {REGISTER_MODEL_CTES}
SELECT feature, category, (row_number() OVER (PARTITION BY feature ORDER BY category) - 1)::INT AS idx, count(id) AS n
FROM dictionary LEFT JOIN facts USING (feature, category) GROUP BY feature, category
"""

ONE_HOT_POSITIONS = f"""
SELECT case_id, label, (3 + max(soc_no) OVER () + max(state_no) OVER ())::INT AS width, bucket AS bucket_pos,
       (2 + soc_no)::INT AS soc_pos, (2 + max(soc_no) OVER () + state_no)::INT AS state_pos
FROM (
    SELECT *, dense_rank() OVER (ORDER BY soc) AS soc_no, dense_rank() OVER (ORDER BY state) AS state_no
    FROM ({CASES})
)
"""

SPLIT_ASSIGNMENTS = (
    f"SELECT case_id, {build_split_expr('case_id')} AS side FROM applications"
)

CLASS_PRIORS = f"""
WITH {REGISTER_MODEL_CTES}
SELECT label, count(*) AS n, count(*) / sum(count(*)) OVER () AS prior FROM cases WHERE side = 'train' GROUP BY label
"""

CATEGORY_COUNTS = (
    f"WITH {REGISTER_MODEL_CTES} SELECT label, feature, category, n FROM tallies"
)

PRESENCE_MODEL = f"WITH {REGISTER_MODEL_CTES} SELECT * EXCLUDE (model) FROM models WHERE model = 'presence'"

MULTINOMIAL_MODEL = f"WITH {REGISTER_MODEL_CTES} SELECT * EXCLUDE (model) FROM models WHERE model = 'multinomial'"

HOLDOUT_PREDICTIONS = f"""
WITH {REGISTER_MODEL_CTES}, {_HOLDOUT_CTES}
SELECT id AS case_id, label, log_score_0, log_score_1, prediction FROM predictions WHERE model = 'presence'
"""

SCORED_UPDATES = f"""
WITH {UPDATE_PREDICTION_CTES}
SELECT update_id, case_id, n_unknown, 1 / (1 + exp(-margin)) AS probability, prediction
FROM predictions JOIN updates USING (id) WHERE model = 'multinomial'
"""

CONFUSION_MATRIX = f"""
WITH {REGISTER_MODEL_CTES}, {_HOLDOUT_CTES},
guesses AS (
    SELECT model, label, prediction FROM {_MODEL_NAMES_SUBQUERY} LEFT JOIN predictions USING (model)
    UNION ALL
    SELECT 'majority', CASE WHEN side = 'test' THEN label END,
           (SELECT (avg(label) >= 0.5)::INT FROM cases WHERE side = 'train')
    FROM cases
)
SELECT model,
       count(*) FILTER (label = 1 AND prediction = 1) AS true_pos,
       count(*) FILTER (label = 0 AND prediction = 1) AS false_pos,
       count(*) FILTER (label = 1 AND prediction = 0) AS false_neg,
       count(*) FILTER (label = 0 AND prediction = 0) AS true_neg,
       (true_pos + true_neg) / nullif(count(label), 0) AS accuracy,
       true_neg / nullif(true_neg + false_neg, 0) AS precision_0, true_neg / nullif(true_neg + false_pos, 0) AS recall_0
FROM guesses GROUP BY model
"""

RANKING_QUALITY = f"""
WITH {REGISTER_MODEL_CTES}, {_HOLDOUT_CTES},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY model ORDER BY round(margin, 9))
              + (count(*) OVER (PARTITION BY model, round(margin, 9)) - 1) / 2 AS midrank
    FROM predictions
)
SELECT model, count(*) FILTER (label = 1) AS n_pos, count(*) FILTER (label = 0) AS n_neg,
       (sum(midrank) FILTER (label = 1) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0) AS auc,
       avg(ln(1 + exp(if(label = 1, -margin, margin)))) AS log_loss
FROM {_MODEL_NAMES_SUBQUERY} LEFT JOIN ranked USING (model) GROUP BY model
"""

SMOOTHING_ACCURACIES = f"""
WITH {_build_validation_ctes("((case_id % 5 + 5) % 5)::INT", "<>", "[0.5, 1, 1.5, 5, 20]", skip_unseen=False)}
SELECT alpha, period AS fold, count(*) AS n_test, {_ACCURACY_COLUMNS} FROM verdicts GROUP BY ALL
"""

YEARLY_ACCURACIES = f"""
WITH {_build_validation_ctes("filing_year", "<", "[1]", skip_unseen=True)}
SELECT period AS filing_year, n_train, count(*) AS n_test, count(*) FILTER (has_unseen) AS n_unseen, {_ACCURACY_COLUMNS}
FROM verdicts GROUP BY ALL
"""
