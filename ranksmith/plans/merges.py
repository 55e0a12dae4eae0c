"""Queries that create a table, merge its change feed in batches and read back the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ranksmith.jobs.merges import CaseTable, DocumentIndex, LinkTable, MergedTable
from ranksmith.jobs.wiki import refresh_ranks
from ranksmith.operators.common.changes import split_by_arrival
from ranksmith.operators.graph.pagerank import compute_pagerank
from ranksmith.plans.inputs import corpus, load_wiki_graph, wiki_pages
from ranksmith.runtime.scratch import new_scratch_path
from ranksmith.sources.tables import read_table
from ranksmith.sources.versioned import VersionedTable

NUM_BATCHES = 3


def index_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the TF-IDF index after merging all document inserts, updates and deletes."""
    index = DocumentIndex(spark, new_scratch_path(spark, "index"))
    index.create(corpus(spark, data_dir))
    _merge_feed(index, read_table(spark, data_dir, "corpus_changes"))
    return index.read()


def link_table_merge_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the link table after merging all page edits and deletions."""
    link_table = LinkTable(spark, new_scratch_path(spark, "links"))
    link_table.create(wiki_pages(spark, data_dir))
    _merge_feed(link_table, read_table(spark, data_dir, "wiki_edits"))
    return link_table.read()


def pagerank_after_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's stored rank before and after refreshing PageRank on the edited wiki."""
    graph = load_wiki_graph(spark, data_dir)
    rank_table = VersionedTable(spark, new_scratch_path(spark, "ranks"))
    rank_table.commit(compute_pagerank(graph))
    link_table = LinkTable(spark, new_scratch_path(spark, "links"))
    link_table.create_from(graph)
    link_table.merge(read_table(spark, data_dir, "wiki_edits"))
    return refresh_ranks(rank_table, link_table.read())


def application_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert application updates into the case table and return the latest record for each case."""
    applications = read_table(spark, data_dir, "applications")
    case_table = CaseTable(spark, new_scratch_path(spark, "register"))
    case_table.create(applications)
    _merge_feed(case_table, read_table(spark, data_dir, "application_updates"))
    return case_table.read().select(*applications.columns, "last_update_id")


def _merge_feed(target_table: MergedTable, feed: DataFrame) -> None:
    for batch in split_by_arrival(feed, NUM_BATCHES):
        target_table.merge(batch)
