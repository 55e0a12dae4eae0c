"""DuckDB reference SQL for :mod:`ranksmith.plans.search`."""

from ranksmith.plans.text_sql import CORPUS_TFIDF_CTES, TOKENS, terms, build_tfidf_ctes


def build_scoring_ctes(queries_sql: str) -> str:
    """Build the ``words`` and ``scores`` CTEs from ``weights`` and a query returning (id, text) rows."""
    return f"""
    asked (query_id, query_text) AS ({queries_sql}),
    words AS (
        SELECT query_id, term, count(*)::INT AS repeats, count(*) OVER (PARTITION BY query_id) AS n_words
        FROM (SELECT query_id, unnest(string_split(query_text, ' ')) AS term FROM asked)
        WHERE term <> '' GROUP BY query_id, term
    ),
    scores AS (SELECT query_id, doc, sum(repeats * tfidf) AS score FROM words JOIN weights USING (term) GROUP BY ALL)"""


SAVED_QUERY_CTES = build_scoring_ctes("SELECT query_id, query_text FROM saved_queries")
RANK_COLUMN = "row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, doc)::INT AS place"

EXAMPLE_SCORES = f"""
WITH {CORPUS_TFIDF_CTES}, {build_scoring_ctes("SELECT 0, 'river stone river Harbor ='")}
SELECT doc AS file_name, score FROM scores
"""

DOCUMENT_SCORES = f"""
WITH {build_tfidf_ctes("SELECT doc_id, text FROM documents")}, {build_scoring_ctes("SELECT 0, 'the der los der The'")}
SELECT doc AS doc_id, score FROM scores
"""

SAVED_QUERY_SCORES = f"WITH {CORPUS_TFIDF_CTES}, {SAVED_QUERY_CTES} SELECT query_id, doc AS file_name, score FROM scores"

TOP_FILES = f"""
WITH {CORPUS_TFIDF_CTES}, {SAVED_QUERY_CTES}
SELECT query_id, {RANK_COLUMN}, doc AS file_name, score, count(*) OVER (PARTITION BY query_id) AS n_hits
FROM scores QUALIFY place <= 10
"""

MATCH_DETAILS = f"""
WITH {CORPUS_TFIDF_CTES}, {SAVED_QUERY_CTES}
SELECT query_id, doc AS file_name, term, repeats, repeats * tfidf AS contribution,
       count(*) OVER (PARTITION BY query_id, doc) = n_words AS has_all_words
FROM words JOIN weights USING (term)
"""

TOP_FILES_LENGTH_NORMALIZED = f"""
WITH {CORPUS_TFIDF_CTES}, {SAVED_QUERY_CTES},
lengths AS (SELECT doc, sqrt(sum(tfidf * tfidf)) AS length FROM weights GROUP BY doc)
SELECT query_id, {RANK_COLUMN}, doc AS file_name, score
FROM (SELECT query_id, doc, score / length AS score FROM scores JOIN lengths USING (doc)) QUALIFY place <= 10
"""

PHRASE_MATCHES = f"""
WITH tokens AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no, pos) AS place FROM ({TOKENS})),
slots AS (
    SELECT query_id, len(phrase) AS length, generate_subscripts(phrase, 1) AS slot, unnest(phrase) AS term
    FROM (SELECT query_id, {terms("query_text")} AS phrase FROM saved_queries)
),
matches AS (
    SELECT query_id, file_name, min(line_no) AS line_no FROM tokens JOIN slots USING (term)
    GROUP BY query_id, file_name, place - slot, length HAVING count(*) = length
)
SELECT query_id, file_name, count(*) AS n_matches, min(line_no) AS first_line_no FROM matches GROUP BY ALL
"""

UNMATCHED_WORDS = f"""
WITH {CORPUS_TFIDF_CTES}, {build_scoring_ctes("SELECT DISTINCT request_id, query_text FROM search_log")},
missing AS (SELECT term AS word, count(*) AS n_requests FROM words ANTI JOIN counts USING (term) GROUP BY ALL)
SELECT word, n_requests, count(doc) AS df_if_lowered FROM missing LEFT JOIN counts ON term = lower(word) GROUP BY ALL
"""
