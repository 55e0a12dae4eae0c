"""Queries over the pages and link graph of a wiki dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ranksmith.jobs import wiki as jobs
from ranksmith.operators.graph import links, redirects
from ranksmith.operators.graph.components import connected_components
from ranksmith.operators.graph.distance import distance_to_most_linked
from ranksmith.operators.graph.pages import audit_dump
from ranksmith.operators.graph.reach import estimate_reach
from ranksmith.plans.inputs import (
    export_as_text_files,
    load_wiki_graph,
    read_wiki_lines,
    wiki_pages,
)
from ranksmith.runtime.scratch import new_scratch_path


def parse_wiki_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the parsed pages, quarantine malformed lines, and return both with an ``is_page`` flag."""
    pages_df, malformed_df = jobs.store_pages(
        read_wiki_lines(spark, data_dir), new_scratch_path(spark, "pages")
    )
    return pages_df.unionByName(malformed_df, allowMissingColumns=True).select(
        "file_name",
        "line_no",
        col("problem").isNull().alias("is_page"),
        "title",
        "body",
    )


def wiki_page_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages, distinct titles, blank lines and malformed lines, per dump file and overall."""
    return audit_dump(read_wiki_lines(spark, data_dir))


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every link with its position in the page."""
    return links.extract_links(wiki_pages(spark, data_dir))


def backlink_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each target's sorted source pages, reading dump files and writing sorted text output."""
    return jobs.index_backlinks(
        spark,
        export_as_text_files(spark, data_dir, "wiki_dump"),
        new_scratch_path(spark, "backlinks"),
    )


def backlink_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate backlinks at 500 titles per row, which bounds row size even for the most linked target."""
    return links.paginate_backlinks(load_wiki_graph(spark, data_dir))


def link_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's in-degree and out-degree to identify orphans, dead ends and frequently linked missing pages."""
    link_counts = links.count_links(links.with_targets(wiki_pages(spark, data_dir)))
    return links.compute_link_degrees(link_counts, outgoing="line_links")


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each redirect chain to an article, a missing page or a cycle."""
    return redirects.resolve_redirects(wiki_pages(spark, data_dir))


def link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the link graph."""
    return connected_components(load_wiki_graph(spark, data_dir))


def link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest-path distance from each node to the most linked target."""
    return distance_to_most_linked(load_wiki_graph(spark, data_dir))


def approx_link_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many nodes can reach each node within three hops."""
    return estimate_reach(load_wiki_graph(spark, data_dir))
