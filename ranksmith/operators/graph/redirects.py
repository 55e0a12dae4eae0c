"""Redirect resolution, and PageRank over the resulting article-to-article graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, when

from ranksmith.functions.wiki import (
    is_redirect,
    extract_link_targets,
    normalize_link_target,
)
from ranksmith.operators.common.joins import lookup_join
from ranksmith.operators.common.ordering import first_per_group
from ranksmith.operators.graph.links import (
    count_links,
    compute_link_degrees,
    with_targets,
)
from ranksmith.operators.graph.pagerank import (
    DAMPING_FACTOR,
    DEFAULT_ITERATIONS,
    rank_flow,
    initial_rank_expr,
)
from ranksmith.operators.graph.pointers import resolve_pointer_chains
from ranksmith.runtime.scratch import MaterializedTable, checkpoint, measure


def resolve_redirects(pages: DataFrame) -> DataFrame:
    """Return ``(title, outcome, final_title, hops)`` for every redirect, following chains of any length.

    ``outcome`` is ``'article'``, ``'missing'`` or ``'loop'``. ``final_title`` and ``hops`` are null
    unless it is ``'article'``.
    """
    return _resolve_redirect_chains(_deduplicate_titles(_add_redirect_target(pages)))


def compute_article_pagerank(
    pages: DataFrame, steps: int = DEFAULT_ITERATIONS, damping: float = DAMPING_FACTOR
) -> DataFrame:
    """Return ``(node, in_links, page_rank)`` for every article, using only article-to-article links.

    Each link is attributed to its final article, after stripping labels and sections and resolving redirects.
    """
    lines = checkpoint(with_targets(_add_redirect_target(pages)))
    titles = _deduplicate_titles(lines)
    articles = _filter_articles(titles)
    resolved_redirects = (
        _resolve_redirect_chains(titles)
        .filter(col("outcome") == "article")
        .select("title", "final_title")
    )
    destinations = resolved_redirects.union(
        articles.frame.select("title", "title")
    ).toDF("name", "dst")
    links = count_links(lines).filter(col("dst").isNotNull())
    normalized_links = measure(
        links.select("src", normalize_link_target(col("dst")).alias("name"), "n_links")
    )
    article_links = lookup_join(
        normalized_links, articles.renamed(title="src"), "src", "left_semi"
    )
    edges = measure(
        lookup_join(article_links, destinations, "name")
        .groupBy("src", "dst")
        .agg(F.sum("n_links").alias("n_links"))
    )
    degrees = compute_link_degrees(edges.frame).select("node", "out_links", "in_links")
    nodes = articles.frame.toDF("node").join(degrees, "node", "left").fillna(0)
    with rank_flow(edges, nodes, damping) as rank_graph:
        return rank_graph.finish(
            rank_graph.steps(
                rank_graph.start(initial_rank_expr(rank_graph.keys.table.rows)), steps
            ),
            "in_links",
        )


def _add_redirect_target(pages: DataFrame) -> DataFrame:
    """Add a ``to`` column with the redirect's target title, or null if there is none."""
    body = col("body")
    return pages.withColumn(
        "to",
        when(
            is_redirect(body), normalize_link_target(get(extract_link_targets(body), 0))
        ),
    )


def _deduplicate_titles(lines: DataFrame) -> MaterializedTable:
    """Return ``(title, to)`` from each title's first line in the dump. ``to`` is null for articles."""
    return measure(
        first_per_group(lines, ["title"], ["file_name", "line_no"]).select(
            "title", "to"
        )
    )


def _filter_articles(titles: MaterializedTable) -> MaterializedTable:
    return titles.view(lambda df: df.filter(col("to").isNull()).select("title"))


def _resolve_redirect_chains(titles: MaterializedTable) -> DataFrame:
    chains = resolve_pointer_chains(
        titles.frame.filter(col("to").isNotNull()).toDF("node", "to")
    )
    articles = _filter_articles(titles).view(
        lambda df: df.toDF("end").withColumn("is_article", lit(True))
    )
    ends_at_article = col("is_article").isNotNull()
    return lookup_join(chains, articles, "end", "left").select(
        col("node").alias("title"),
        when(ends_at_article, "article")
        .when(col("end").isNull(), "loop")
        .otherwise("missing")
        .alias("outcome"),
        when(ends_at_article, col("end")).alias("final_title"),
        when(ends_at_article, col("hops").cast("int")).alias("hops"),
    )
