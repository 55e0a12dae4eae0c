"""DuckDB reference SQL for :mod:`ranksmith.plans.streams`, written as batch queries over the complete feeds."""

from ranksmith.plans.classification_sql import (
    UPDATE_PREDICTION_CTES,
    build_training_ctes,
)
from ranksmith.plans.merges_sql import EDITED_LINKS_CTES, MERGED_REGISTER
from ranksmith.plans.regression_sql import (
    TERM_NAME_COLUMN,
    VALID_OBSERVATIONS_CTE,
    build_least_squares_ctes,
)
from ranksmith.plans.search_sql import RANK_COLUMN, SAVED_QUERY_CTES, build_scoring_ctes
from ranksmith.plans.text_sql import CORPUS_TFIDF_CTES, terms
from ranksmith.plans.wiki_sql import GRAPH_CTES

TERM_STATISTICS = f"""
WITH {CORPUS_TFIDF_CTES}
SELECT term, sum(n)::BIGINT AS n, df, log10(1 + n_docs // df) AS idf FROM weights GROUP BY ALL
"""

REQUEST_RESULTS = f"""
WITH {CORPUS_TFIDF_CTES}, {build_scoring_ctes("SELECT DISTINCT query_text, query_text FROM search_log")},
best AS (SELECT *, {RANK_COLUMN}, count(*) OVER (PARTITION BY query_id) AS hits FROM scores QUALIFY place = 1)
SELECT request_id, coalesce(hits, 0) AS n_hits, doc AS best_file, score AS best_score
FROM (SELECT DISTINCT request_id, query_text FROM search_log) LEFT JOIN best ON query_id = query_text
"""

ALERTS = f"""
WITH {CORPUS_TFIDF_CTES}, {SAVED_QUERY_CTES},
frequencies AS (SELECT term, count(*) AS df FROM counts GROUP BY term),
written AS (
    SELECT change_id, file_name, term, count(*) AS n
    FROM (SELECT *, unnest({terms("body")}) AS term FROM (SELECT DISTINCT * FROM corpus_changes WHERE NOT removed))
    GROUP BY ALL
)
SELECT change_id, query_id, file_name,
       sum(repeats * (1 + log10(n)) * log10(1 + (FROM corpus) // coalesce(df, 1))) AS score
FROM written JOIN words USING (term) LEFT JOIN frequencies USING (term)
GROUP BY change_id, query_id, file_name, n_words HAVING count(*) = n_words
"""

HOURLY_WORD_COUNTS = """
SELECT asked_at::DATE AS asked_on, hour(asked_at)::INT AS asked_hour, word, count(*) AS n_requests,
       count(*) FILTER (received_at > asked_at + INTERVAL 1 HOUR) AS n_late
FROM (SELECT DISTINCT request_id, asked_at, received_at, unnest(string_split(query_text, ' ')) AS word FROM search_log)
WHERE word <> '' GROUP BY ALL
"""

BACKLINK_COUNTS = f"""
WITH {GRAPH_CTES}, {EDITED_LINKS_CTES}
SELECT dst, count(*) AS n_links, count(DISTINCT src) AS n_sources FROM edited_links GROUP BY dst
"""

MONTHLY_COEFFICIENTS = f"""
WITH RECURSIVE {VALID_OBSERVATIONS_CTE},
{build_least_squares_ctes("SELECT date_trunc('month', observed_at)::DATE, vals, 0 FROM usable WHERE observed_at IS NOT NULL")}
SELECT problem AS month_start, {TERM_NAME_COLUMN}, n, coefficient FROM fits
"""

CURRENT_PRESENCE_MODEL = f"""
WITH {build_training_ctes(f"(SELECT *, 'train' AS side FROM ({MERGED_REGISTER}))")}
SELECT label, feature, category, n, prior, likelihood FROM models JOIN tallies USING (label, feature, category)
WHERE model = 'presence'
"""

DAILY_ACCURACY = f"""
WITH {UPDATE_PREDICTION_CTES}
SELECT changed_at::DATE AS changed_on, count(*) - count(prediction) AS n_rejected, count(prediction) AS n_scored,
       count(*) FILTER (n_unknown > 0) AS n_unseen, count(*) FILTER (prediction = label) AS correct,
       correct / nullif(n_scored, 0) AS accuracy
FROM updates LEFT JOIN (FROM predictions WHERE model = 'presence') USING (id) GROUP BY changed_on
"""
