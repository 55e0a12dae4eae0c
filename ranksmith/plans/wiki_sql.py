"""DuckDB SQL equivalents of the queries in :mod:`ranksmith.plans.wiki`."""


def build_trim_expr(text: str) -> str:
    return rf"regexp_replace({text}, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g')"


def build_link_targets_expr(body: str) -> str:
    """Build a SQL expression that extracts the list of link targets from ``body``."""
    matches_expr = rf"regexp_extract_all({body}, '(?s)\[\[.*?\]\]')"
    return f"[name FOR name IN [replace(replace(link, '[[', ''), ']]', '') FOR link IN {matches_expr}] IF name <> '']"


def build_target_title_expr(target: str) -> str:
    return build_trim_expr(f"regexp_extract({target}, '^[^|#]*')")


GRAPH_CTES = f"""
elements AS (
    SELECT file_name, line_no, coalesce({build_trim_expr("line")}, '') = '' AS is_blank,
           regexp_extract(line, '(?s)<title>(.+?)</title>', 1) AS title,
           regexp_extract(line, '(?s)<text(.+?)</text>', 1) AS body
    FROM wiki_dump
),
parsed AS (
    SELECT file_name, line_no, {build_trim_expr("title")} AS title, body
    FROM elements WHERE elements.title <> '' AND body <> ''
),
links AS (
    SELECT file_name, line_no, (generate_subscripts(names, 1) - 1)::INT AS pos, title AS src, unnest(names) AS dst
    FROM (SELECT *, {build_link_targets_expr("body")} AS names FROM parsed)
),
nodes AS (SELECT title AS node FROM parsed UNION SELECT dst FROM links)"""

REDIRECT_CTES = f"""
titles AS (
    SELECT title, CASE WHEN regexp_matches(body, '(?i)^[^>]*>#REDIRECT')
                       THEN {build_target_title_expr(f"({build_link_targets_expr('body')})[1]")} END AS target
    FROM parsed QUALIFY row_number() OVER (PARTITION BY title ORDER BY file_name, line_no) = 1
),
ways (title, reached, visited) AS (
    SELECT title, target, [title] FROM titles WHERE target IS NOT NULL
    UNION ALL
    SELECT ways.title, titles.target, list_append(visited, reached)
    FROM ways JOIN titles ON titles.title = reached
    WHERE titles.target IS NOT NULL AND NOT list_contains(visited, reached)
),
redirects AS (
    SELECT ways.title,
           CASE WHEN titles.title IS NULL THEN 'missing' WHEN target IS NULL THEN 'article' ELSE 'loop' END AS outcome,
           CASE WHEN outcome = 'article' THEN reached END AS final_title,
           CASE WHEN outcome = 'article' THEN len(visited)::INT END AS hops
    FROM ways LEFT JOIN titles ON titles.title = reached
    QUALIFY row_number() OVER (PARTITION BY ways.title ORDER BY len(visited) DESC) = 1
)"""

PARSED_LINES = f"""
WITH {GRAPH_CTES}
SELECT file_name, line_no, parsed.title IS NOT NULL AS is_page, parsed.title, parsed.body
FROM elements LEFT JOIN parsed USING (file_name, line_no) WHERE NOT is_blank
"""

LINE_AUDIT = f"""
WITH {GRAPH_CTES}
SELECT grouping(file_name) = 1 AS is_total, coalesce(file_name, '') AS file_name,
       count(*) FILTER (is_blank) AS n_blank,
       count(*) FILTER (NOT is_blank AND parsed.title IS NULL) AS n_malformed,
       count(parsed.title) AS n_pages, count(DISTINCT parsed.title) AS n_titles
FROM elements LEFT JOIN parsed USING (file_name, line_no) GROUP BY ROLLUP (elements.file_name)
"""

LINKS = f"WITH {GRAPH_CTES} FROM links"

BACKLINKS = f"""
WITH {GRAPH_CTES}
SELECT dst, count(*) AS n_links, string_agg(src, '#####' ORDER BY src) AS sources FROM links GROUP BY dst
"""

BACKLINK_PAGES = f"""
WITH {GRAPH_CTES},
numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY dst ORDER BY src) - 1) // 500 + 1 AS page_no
    FROM (SELECT DISTINCT dst, src FROM links)
)
SELECT dst, page_no, count(*) AS n_sources, string_agg(src, '#####' ORDER BY src) AS sources FROM numbered GROUP BY ALL
"""

DEGREES = f"""
WITH {GRAPH_CTES}
SELECT node, node IN (SELECT title FROM parsed) AS has_page,
       (SELECT count(*) FROM links WHERE src = node) AS out_links,
       (SELECT count(*) FROM links WHERE dst = node) AS in_links,
       (SELECT count(DISTINCT dst) FROM links WHERE src = node) AS out_targets,
       (SELECT count(DISTINCT src) FROM links WHERE dst = node) AS in_sources
FROM nodes
"""

REDIRECTS = f"WITH RECURSIVE {GRAPH_CTES}, {REDIRECT_CTES} FROM redirects"

COMPONENTS = f"""
WITH RECURSIVE {GRAPH_CTES},
neighbours AS (SELECT src, dst FROM links UNION SELECT dst, src FROM links UNION SELECT node, node FROM nodes),
passes (node, component, changed) AS (
    SELECT node, node, true FROM nodes
    UNION ALL
    SELECT dst, min(component), min(component) < min(component) FILTER (src = dst)
    FROM passes JOIN neighbours ON src = node WHERE EXISTS (FROM passes WHERE changed) GROUP BY dst
)
SELECT *, count(*) OVER (PARTITION BY component) AS component_size
FROM (SELECT node, min(component) AS component FROM passes GROUP BY node)
"""

DISTANCES = f"""
WITH RECURSIVE {GRAPH_CTES},
most_linked AS (SELECT dst FROM links GROUP BY dst ORDER BY count(*) DESC, dst LIMIT 1),
hops AS (SELECT src, dst, 1 AS length FROM links UNION SELECT node, node, 0 FROM nodes),
levels (node, distance, level) AS (
    SELECT dst, 0, 0 FROM most_linked
    UNION ALL
    SELECT src, min(distance + length), min(level) + 1
    FROM levels JOIN hops ON dst = node WHERE EXISTS (FROM levels WHERE distance = level) GROUP BY src
)
SELECT node, (FROM most_linked) AS goal, min(distance) AS distance
FROM nodes LEFT JOIN levels USING (node) GROUP BY node
"""
