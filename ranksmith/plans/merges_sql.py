"""DuckDB reference SQL for :mod:`ranksmith.plans.merges`, written as full rebuilds over the final data."""

from ranksmith.plans.ranking_sql import PAGERANK_CTES, build_iteration_ctes
from ranksmith.plans.text_sql import build_tfidf_ctes
from ranksmith.plans.wiki_sql import GRAPH_CTES, build_link_targets_expr


def _build_latest_record_sql(
    feed_table: str, key_col: str, event_time_col: str, event_id_col: str
) -> str:
    return f"FROM {feed_table} QUALIFY row_number() OVER (PARTITION BY {key_col} ORDER BY {event_time_col} DESC, {event_id_col} DESC) = 1"


EDITED_LINKS_CTES = f"""
last_edits AS ({_build_latest_record_sql("wiki_edits", "title", "edited_at", "edit_id")}),
edited_links AS (
    SELECT src, dst FROM links ANTI JOIN last_edits ON src = title
    UNION ALL
    SELECT title, unnest({build_link_targets_expr("body")}) FROM last_edits WHERE NOT removed
)"""

MERGED_INDEX = f"""
WITH last_changes AS ({_build_latest_record_sql("corpus_changes", "file_name", "changed_at", "change_id")}),
final_texts AS (
    SELECT file_name, line FROM corpus_lines ANTI JOIN last_changes USING (file_name)
    UNION ALL
    SELECT file_name, body FROM last_changes WHERE NOT removed
),
{build_tfidf_ctes("FROM final_texts")}
SELECT term, doc AS file_name, n, tfidf FROM weights
"""

MERGED_LINKS = f"WITH {GRAPH_CTES}, {EDITED_LINKS_CTES} SELECT src, dst, count(*) AS n_links FROM edited_links GROUP BY ALL"

REFRESHED_RANKS = f"""
WITH {PAGERANK_CTES}, {EDITED_LINKS_CTES},
fresh0 AS (
    SELECT node, coalesce(page_rank, 0.15) AS page_rank
    FROM (SELECT src AS node FROM edited_links UNION SELECT dst FROM edited_links) LEFT JOIN ranks10 USING (node)
),
{build_iteration_ctes("fresh", "edited_links")}
SELECT node, ranks10.page_rank AS old_rank, fresh10.page_rank AS new_rank FROM ranks10 FULL JOIN fresh10 USING (node)
"""

MERGED_REGISTER = f"""
WITH last_updates AS ({_build_latest_record_sql("application_updates", "case_id", "changed_at", "update_id")})
SELECT *, NULL::BIGINT AS last_update_id FROM applications ANTI JOIN last_updates USING (case_id)
UNION ALL BY NAME
SELECT case_id, u.status, employer, u.soc, job_title, full_time, u.wage, filing_year, city, u.state,
       update_id AS last_update_id
FROM last_updates AS u LEFT JOIN applications USING (case_id)
"""
