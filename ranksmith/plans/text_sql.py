"""DuckDB SQL equivalents of the queries in :mod:`ranksmith.plans.text`."""

_WORD_CHAR = r"[\p{L}\p{Nd}_]"
_NON_WORD_CHAR = r"[^\p{L}\p{Nd}_]"
_PUNCTUATION_CHAR = r"[^\p{L}\p{Nd}_ \t\x0B\f]"
_TERM_PATTERN = rf"{_WORD_CHAR}+|\A{_NON_WORD_CHAR}+\z|\A{_NON_WORD_CHAR}*{_PUNCTUATION_CHAR}|{_PUNCTUATION_CHAR}{_NON_WORD_CHAR}*\z|{_PUNCTUATION_CHAR}(?:{_NON_WORD_CHAR}*{_PUNCTUATION_CHAR})?"


def build_cased_terms_expr(text: str) -> str:
    """Build a SQL expression that tokenizes ``text`` into a list of terms, preserving case."""
    return rf"flatten([regexp_extract_all(part, '{_TERM_PATTERN}') FOR part IN regexp_split_to_array({text}, '[\r\n]')])"


def terms(text: str) -> str:
    return f"[lower(piece) FOR piece IN {build_cased_terms_expr(text)}]"


def build_tfidf_ctes(docs_query: str) -> str:
    """Build the ``docs``, ``corpus``, ``counts`` and ``weights`` CTEs from a query returning (key, text) rows."""
    return f"""
    docs (doc, text) AS ({docs_query}),
    corpus AS (SELECT count(DISTINCT doc) AS n_docs FROM docs),
    counts AS (
        SELECT term, doc, count(*) AS n FROM (SELECT doc, unnest({terms("text")}) AS term FROM docs) GROUP BY ALL
    ),
    weights AS (
        SELECT *, (1 + log10(n)) * log10(1 + n_docs // df) AS tfidf
        FROM (SELECT *, count(*) OVER (PARTITION BY term) AS df, (FROM corpus) AS n_docs FROM counts)
    )"""


CORPUS_TFIDF_CTES = build_tfidf_ctes("SELECT file_name, line FROM corpus_lines")

FILE_SIZES = """
SELECT file_name, count(line) AS n_lines, coalesce(sum(length(rtrim(line, chr(13)))), 0)::BIGINT AS n_chars
FROM corpus_lines GROUP BY ALL
"""

TOKENS = f"""
SELECT file_name, line_no, (generate_subscripts(terms, 1) - 1)::INT AS pos, unnest(terms) AS term
FROM (SELECT *, {terms("line")} AS terms FROM corpus_lines)
"""

WORD_COUNTS = f"WITH {CORPUS_TFIDF_CTES} SELECT term, doc AS file_name, n FROM counts"

CASED_WORD_COUNTS = f"""
SELECT term, file_name, count(*) AS n
FROM (SELECT file_name, unnest({build_cased_terms_expr("line")}) AS term FROM corpus_lines) GROUP BY ALL
"""

TERM_FREQUENCIES = f"WITH {CORPUS_TFIDF_CTES} SELECT term, doc AS file_name, 1 + log10(n) AS tf FROM counts"

TFIDF = f"WITH {CORPUS_TFIDF_CTES} SELECT term, doc AS file_name, tfidf FROM weights"

VOCABULARY = f"""
WITH {CORPUS_TFIDF_CTES}
SELECT DISTINCT term, df, n_docs, log10(1 + n_docs // df) AS idf, log10(1 + n_docs / df) AS idf_exact FROM weights
"""

DOCUMENT_TFIDF = f"""
WITH {build_tfidf_ctes("SELECT doc_id, text FROM documents")}
SELECT term, doc AS doc_id, n, tfidf, (1 + log10(n)) * log10(1 + n_docs / df) AS tfidf_exact FROM weights
"""

KEYWORDS = f"""
WITH {CORPUS_TFIDF_CTES}
SELECT doc AS file_name, row_number() OVER (PARTITION BY doc ORDER BY round(tfidf, 9) DESC, term)::INT AS place,
       term, tfidf
FROM weights QUALIFY place <= 10
"""

TOPICS = f"""
WITH {CORPUS_TFIDF_CTES},
examples AS (
    SELECT DISTINCT file_name AS doc, topic FROM corpus_topics
    WHERE topic IS NOT NULL AND file_name IN (SELECT doc FROM docs)
),
vocabulary AS (SELECT term FROM counts JOIN examples USING (doc) GROUP BY term HAVING count(*) >= 3),
known AS (FROM counts SEMI JOIN vocabulary USING (term)),
seen AS (SELECT topic, term, sum(n) AS occurrences FROM known JOIN examples USING (doc) GROUP BY ALL),
topics AS (
    SELECT topic, ln((count(*) + 1) / (sum(count(*)) OVER () + count(*) OVER ())) AS log_prior,
           (SELECT coalesce(sum(occurrences), 0) FROM seen WHERE seen.topic = examples.topic)
           + (SELECT count(*) FROM vocabulary) AS total
    FROM examples GROUP BY topic
),
choices AS (SELECT doc, unnest((SELECT list(topic) FROM topics)) AS topic FROM (SELECT DISTINCT doc FROM docs)),
scores AS (
    SELECT doc, topic, log_prior + coalesce(sum(n * ln((coalesce(occurrences, 0) + 1) / total)), 0) AS log_score
    FROM choices JOIN topics USING (topic) LEFT JOIN known USING (doc) LEFT JOIN seen USING (topic, term)
    GROUP BY doc, topic, log_prior
)
SELECT doc AS file_name, topic, log_score, doc IN (SELECT doc FROM examples) AS is_example
FROM scores QUALIFY row_number() OVER (PARTITION BY doc ORDER BY round(log_score, 6) DESC, topic) = 1
"""
