"""DuckDB reference SQL for :mod:`ranksmith.plans.ranking`."""

from ranksmith.plans.search_sql import RANK_COLUMN, SAVED_QUERY_CTES
from ranksmith.plans.text_sql import terms, build_tfidf_ctes
from ranksmith.plans.wiki_sql import GRAPH_CTES, REDIRECT_CTES, build_target_title_expr


def build_iteration_ctes(
    prefix: str, links_table: str, rank_expr: str = "0.15 + 0.85 * received"
) -> str:
    """Build the PageRank iteration CTEs ``<prefix>1`` to ``<prefix>10`` from the initial ranks in ``<prefix>0``.

    ``links_table`` must have one row per link. ``rank_expr`` may reference ``received`` (the sum of
    incoming contributions), the columns of ``<prefix>0`` and the CTE ``earlier`` (the previous iteration).
    """
    edge_weights_cte = f"""
    {prefix}_shares AS (
        SELECT src, dst, count(*) AS n_links, count(*) / sum(count(*)) OVER (PARTITION BY src) AS share
        FROM {links_table} GROUP BY src, dst
    )"""
    iteration_ctes = (f"""
        {prefix}{step} AS MATERIALIZED (
            WITH earlier AS (FROM {prefix}{step - 1}),
            inflow AS (
                SELECT dst AS node, sum(share * page_rank) AS total
                FROM {prefix}_shares JOIN earlier ON src = earlier.node GROUP BY dst
            )
            SELECT * EXCLUDE (received) REPLACE (({rank_expr})::DOUBLE AS page_rank)
            FROM (SELECT earlier.*, coalesce(total, 0) AS received FROM earlier LEFT JOIN inflow USING (node))
        )""" for step in range(1, 11))
    return ",".join([edge_weights_cte, *iteration_ctes])


PAGERANK_CTES = f"""
{GRAPH_CTES},
linked AS (SELECT src AS node FROM links UNION SELECT dst FROM links),
ranks0 AS (
    SELECT node, (node IN (SELECT title FROM parsed))::INT / (SELECT count(*) FROM parsed) AS page_rank FROM linked
),
{build_iteration_ctes("ranks", "links")}"""

INITIAL_RANKS = f"""
WITH {GRAPH_CTES}
SELECT title AS node, 1 / (SELECT count(*) FROM parsed) AS page_rank, count(dst) AS out_degree,
       coalesce(string_agg(dst, '#####' ORDER BY file_name, line_no, pos), '') AS links
FROM parsed LEFT JOIN links USING (file_name, line_no) GROUP BY title
"""

RANKS = f"WITH {PAGERANK_CTES} FROM ranks10"

RANKS_AT_FOUR_AND_TEN = f"""
WITH {PAGERANK_CTES}
SELECT node, ranks4.page_rank AS rank_at_stop, ranks10.page_rank FROM ranks4 JOIN ranks10 USING (node)
"""

ITERATION_METRICS = f"""
WITH {PAGERANK_CTES},
history AS ({" UNION ALL ".join(f"SELECT {step} AS step_no, * FROM ranks{step}" for step in range(11))})
SELECT step_no, sum(page_rank) AS total_rank, max(page_rank) AS max_rank, sum(abs(change)) AS total_change,
       coalesce(sum(page_rank) FILTER (node NOT IN (SELECT src FROM links)), 0) AS dead_end_rank
FROM (SELECT *, page_rank - lag(page_rank) OVER (PARTITION BY node ORDER BY step_no) AS change FROM history)
WHERE step_no > 0 GROUP BY step_no
"""

CONTRIBUTIONS = f"""
WITH {PAGERANK_CTES}
SELECT src, dst, n_links, share * page_rank AS contribution FROM ranks_shares JOIN ranks9 ON src = node
"""

TOP_PAGES = f"""
WITH {PAGERANK_CTES}
SELECT row_number() OVER (ORDER BY round(page_rank, 9) DESC, node)::INT AS place, node, page_rank,
       node IN (SELECT title FROM parsed) AS has_page
FROM ranks10 QUALIFY place <= 100
"""

_DANGLING_RANK_SUBQUERY = (
    "(SELECT coalesce(sum(page_rank), 0) FROM earlier WHERE is_dead_end)"
)

NORMALIZED_RANKS = f"""
WITH {GRAPH_CTES},
ranks0 AS (
    SELECT node, node NOT IN (SELECT src FROM links) AS is_dead_end,
           count(*) OVER () AS n_nodes, 1 / count(*) OVER () AS page_rank
    FROM nodes
),
{build_iteration_ctes("ranks", "links", f"0.15 / n_nodes + 0.85 * (received + {_DANGLING_RANK_SUBQUERY} / n_nodes)")}
SELECT node, page_rank FROM ranks10
"""

ARTICLE_RANKS = f"""
WITH RECURSIVE {GRAPH_CTES}, {REDIRECT_CTES},
articles AS (SELECT title FROM titles WHERE target IS NULL),
destinations AS (
    SELECT title, final_title FROM redirects WHERE outcome = 'article' UNION ALL SELECT title, title FROM articles
),
kept AS (
    SELECT src, final_title AS dst FROM links JOIN destinations ON title = {build_target_title_expr("links.dst")}
    WHERE src IN (FROM articles)
),
ranks0 AS (SELECT title AS node, 1 / count(*) OVER () AS page_rank FROM articles),
{build_iteration_ctes("ranks", "kept")}
SELECT node, (SELECT count(*) FROM kept WHERE dst = node) AS in_links, page_rank FROM ranks10
"""

PERSONALIZED_RANKS = f"""
WITH {GRAPH_CTES},
chosen AS (SELECT DISTINCT title FROM parsed WHERE list_contains({terms("body")}, 'harbor')),
ranks0 AS (
    SELECT *, CASE WHEN is_chosen THEN 1 / sum(is_chosen::INT) OVER () ELSE 0 END AS jump, jump AS page_rank
    FROM (SELECT node, node IN (FROM chosen) AS is_chosen FROM nodes)
),
{build_iteration_ctes("ranks", "links", "0.15 * jump + 0.85 * received")}
SELECT node, is_chosen, page_rank FROM ranks10
"""

_HITS_ITERATION_CTES = ",".join(f"""
    authorities{step} AS MATERIALIZED (
        SELECT dst AS node, sum(hub) / sum(sum(hub)) OVER () AS authority
        FROM links JOIN hubs{step - 1} AS hubs ON src = hubs.node GROUP BY dst
    ),
    hubs{step} AS MATERIALIZED (
        SELECT src AS node, sum(authority) / sum(sum(authority)) OVER () AS hub
        FROM links JOIN authorities{step} AS authorities ON dst = authorities.node GROUP BY src
    )""" for step in range(1, 11))

HUBS_AND_AUTHORITIES = f"""
WITH {GRAPH_CTES}, hubs0 AS (SELECT DISTINCT src AS node, 1::DOUBLE AS hub FROM links), {_HITS_ITERATION_CTES}
SELECT node, coalesce(hub, 0) AS hub, coalesce(authority, 0) AS authority
FROM hubs10 FULL JOIN authorities10 USING (node)
"""

RANKED_PAGE_SEARCH = f"""
WITH {PAGERANK_CTES}, {build_tfidf_ctes("SELECT title, body FROM parsed")}, {SAVED_QUERY_CTES}
SELECT query_id, {RANK_COLUMN}, doc AS title, text_score, page_rank, score
FROM (
    SELECT query_id, doc, scores.score AS text_score, coalesce(ranks10.page_rank, 0.15) AS page_rank,
           scores.score * coalesce(ranks10.page_rank, 0.15) AS score
    FROM scores LEFT JOIN ranks10 ON node = doc
)
QUALIFY place <= 10
"""
