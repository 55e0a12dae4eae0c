"""Queries that rank wiki pages using link analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ranksmith.jobs import wiki as jobs
from ranksmith.operators.graph import hits, page_search, pagerank
from ranksmith.operators.graph.redirects import compute_article_pagerank
from ranksmith.plans.inputs import (
    export_as_text_files,
    load_wiki_graph,
    read_wiki_lines,
    wiki_pages,
)
from ranksmith.runtime.scratch import new_scratch_path
from ranksmith.sources.tables import read_table


def initial_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial PageRank state: each page with its initial rank and ordered outgoing links."""
    return pagerank.initialize_ranks(wiki_pages(spark, data_dir))


def pagerank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten PageRank iterations on the dump files and write text output sorted by descending rank."""
    return jobs.rank_pages(
        spark,
        export_as_text_files(spark, data_dir, "wiki_dump"),
        new_scratch_path(spark, "ranks"),
    )


def pagerank_resume(
    spark: SparkSession, data_dir: str, stop_after: int = 4
) -> DataFrame:
    """Split ten PageRank iterations across two runs and return the checkpointed and final ranks."""
    lines = read_wiki_lines(spark, data_dir)
    checkpoint_dir = new_scratch_path(spark, "rank-steps")
    jobs.rank_resumably(lines, checkpoint_dir, stop_after=stop_after)
    resumed_run = jobs.rank_resumably(lines, checkpoint_dir)
    return resumed_run.resumed_ranks.withColumnRenamed(
        "page_rank", "rank_at_stop"
    ).join(resumed_run.ranks, "node")


def pagerank_step_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return convergence metrics for each of the ten PageRank iterations."""
    return pagerank.compute_iteration_metrics(load_wiki_graph(spark, data_dir))


def rank_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's rank contribution to each of its link targets in the tenth iteration."""
    return pagerank.compute_rank_contributions(load_wiki_graph(spark, data_dir))


def top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 nodes by PageRank."""
    graph = load_wiki_graph(spark, data_dir)
    return pagerank.get_top_pages(graph, pagerank.compute_pagerank(graph))


def pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank until every rank is within 0.1% of its converged value."""
    return pagerank.compute_converged_pagerank(load_wiki_graph(spark, data_dir))


def pagerank_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank as a probability distribution so that ranks are comparable across dumps."""
    return pagerank.compute_normalized_pagerank(load_wiki_graph(spark, data_dir))


def pagerank_resolved_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over articles only, resolving each link through redirects to its final target."""
    return compute_article_pagerank(wiki_pages(spark, data_dir))


def query_biased_pagerank(
    spark: SparkSession, data_dir: str, term: str = "harbor"
) -> DataFrame:
    """Compute personalized PageRank seeded with the pages that contain ``term``."""
    return page_search.compute_term_personalized_pagerank(
        wiki_pages(spark, data_dir), term
    )


def hubs_and_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute HITS hub and authority scores for each node."""
    return hits.compute_hits(load_wiki_graph(spark, data_dir))


def wiki_search_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pages for each saved query, scored by TF-IDF relevance times PageRank."""
    return page_search.search_pages_with_pagerank(
        wiki_pages(spark, data_dir), read_table(spark, data_dir, "saved_queries")
    )
