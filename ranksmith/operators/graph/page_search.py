"""Full-text search over wiki pages, ranked with PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col

from ranksmith.functions.text import tokenize_lowercase, may_contain_any
from ranksmith.operators.common.joins import lookup_join
from ranksmith.operators.graph.links import LinkGraph, with_targets
from ranksmith.operators.graph.pagerank import (
    base_rank,
    compute_personalized_pagerank,
    compute_pagerank,
)
from ranksmith.operators.text.search import get_top_documents, tokenize_queries, search
from ranksmith.operators.text.tfidf import tfidf
from ranksmith.runtime.scratch import checkpoint


def compute_term_personalized_pagerank(pages: DataFrame, term: str) -> DataFrame:
    """Return ``(node, is_chosen, page_rank)``, using the pages that contain ``term`` as the teleport set."""
    body = col("body")
    contains_term = may_contain_any(body, [term]) & array_contains(
        tokenize_lowercase(body), term
    )
    parsed_pages = checkpoint(
        with_targets(pages.select("title", "body", contains_term.alias("mentions")))
    )
    teleport_nodes = (
        parsed_pages.filter("mentions").select(col("title").alias("node")).distinct()
    )
    return compute_personalized_pagerank(
        LinkGraph.from_targets(parsed_pages), teleport_nodes
    )


def search_pages_with_pagerank(
    pages: DataFrame, queries: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` pages per query, ranked by TF-IDF times PageRank.

    The output columns are ``(query_id, place, title, text_score, page_rank, score)``. A document
    consists of all bodies with the same title, including markup. Isolated pages get the base rank.
    """
    graph = LinkGraph.from_pages(pages)
    query_terms = tokenize_queries(queries)
    index = tfidf(pages.select("title", "body").toDF("doc", "text"), wanted=query_terms)
    matches = search(index, query_terms).withColumnRenamed("score", "text_score")
    scored = (
        lookup_join(
            matches, compute_pagerank(graph).toDF("doc", "page_rank"), "doc", "left"
        )
        .fillna({"page_rank": base_rank()})
        .withColumn("score", col("text_score") * col("page_rank"))
    )
    return get_top_documents(scored, k).select(
        "query_id",
        "place",
        col("doc").alias("title"),
        "text_score",
        "page_rank",
        "score",
    )
