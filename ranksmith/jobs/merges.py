"""Persisted tables that are updated incrementally from change data capture (CDC) feeds.

For each key, the change with the latest event time wins regardless of arrival order, with ties broken
by the largest id. Deletes are stored as tombstones, so a late-arriving older change cannot restore a
deleted key and replaying a batch is idempotent. A merge writes only the changed keys.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode_outer, lit, when

from ranksmith.functions.wiki import extract_link_targets
from ranksmith.operators.common.changes import filter_newer_changes
from ranksmith.operators.common.joins import lookup_join
from ranksmith.operators.graph.links import LinkGraph
from ranksmith.operators.text.terms import marked_word_count
from ranksmith.operators.text.tfidf import Vocabulary
from ranksmith.runtime.scratch import measure
from ranksmith.sources.patched import UpsertTable
from ranksmith.sources.versioned import VersionedTable


class MergedTable(ABC):
    """Base class for tables whose rows are derived from the latest change for each key."""

    key: str
    event_time: str
    event_id: str

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(spark, path, [self.key])

    @abstractmethod
    def create(self, snapshot_df: DataFrame, /) -> None:
        """Write the initial snapshot. This is a no-op if the table is already initialized."""

    def merge(self, changes: DataFrame, version: int | None = None) -> None:
        """Upsert one batch of changes atomically. Readers see the previous version until the commit completes."""
        newer_changes = filter_newer_changes(
            changes, self._table.unfolded(), self.key, [self.event_time, self.event_id]
        )
        self._table.commit(self._rows_for(newer_changes), version)

    def difference(self, version: int) -> DataFrame:
        """Return the rows that merge ``version`` inserted (``sign`` 1) and deleted (``sign`` -1)."""
        return self._table.difference(version)

    def _create(self, snapshot_df: DataFrame) -> None:
        """Commit version 0 from rows that have the change schema without the event time and event id."""
        self._table.commit(self._rows_for(self._unstamped(snapshot_df)), 0)

    def _unstamped(self, df: DataFrame) -> DataFrame:
        null_col = lit(None)
        return df.withColumns(
            {
                self.event_time: null_col.cast("timestamp_ntz"),
                self.event_id: null_col.cast("long"),
            }
        )

    @abstractmethod
    def _rows_for(self, changes: DataFrame) -> DataFrame:
        """Convert changes (one per key) to table rows.

        Each change must produce at least one row, and every row must include the key, event time and event id.
        """


class DocumentIndex(MergedTable):
    """A TF-IDF index updated from a change feed of ``(change_id, file_name, removed, body, changed_at)``.

    Term counts are stored and weights are computed at read time, because adding one file changes every weight.
    """

    key, event_time, event_id = "file_name", "changed_at", "change_id"

    def create(self, docs: DataFrame) -> None:
        """Build the initial index from a corpus with columns ``(doc, text)``."""
        self._create(
            docs.select("doc", "text", lit(False)).toDF("file_name", "body", "removed")
        )

    def read(self) -> DataFrame:
        """Return the current index as ``(term, file_name, n, tfidf)``."""
        counts = (
            self._table.read().filter(~col("removed")).select("term", "file_name", "n")
        )
        vocabulary = Vocabulary.of(counts)
        return vocabulary.attach(counts).select(
            "term", "file_name", "n", vocabulary.weight().alias("tfidf")
        )

    def _rows_for(self, changes: DataFrame) -> DataFrame:
        text = when(~col("removed"), col("body")).alias("text")
        return marked_word_count(
            changes.select("file_name", "changed_at", "change_id", "removed", text)
        )


class LinkTable(MergedTable):
    """A wiki link table updated from a change feed of ``(edit_id, title, removed, body, edited_at)``."""

    key, event_time, event_id = "title", "edited_at", "edit_id"

    def create(self, pages: DataFrame) -> None:
        """Build the initial link table from pages with columns ``(title, body)``."""
        self._create(pages.select("title", "body", lit(False).alias("removed")))

    def create_from(self, graph: LinkGraph) -> None:
        """Like :meth:`create`, but from a graph with precomputed link counts."""
        self._table.commit(
            self._unstamped(graph.links.frame.withColumnRenamed("src", "title")), 0
        )

    def read(self) -> DataFrame:
        """Return the current links as ``(src, dst, n_links)``. Links to deleted pages are retained."""
        return (
            self._table.read()
            .filter(col("dst").isNotNull())
            .select(col("title").alias("src"), "dst", "n_links")
        )

    def _rows_for(self, changes: DataFrame) -> DataFrame:
        dst = explode_outer(when(~col("removed"), extract_link_targets("body"))).alias(
            "dst"
        )
        links = changes.select("title", "edited_at", "edit_id", dst)
        return links.groupBy(*links.columns).agg(count("dst").alias("n_links"))


class CaseTable(MergedTable):
    """An applications table updated from a change feed of ``(update_id, case_id, status, soc, wage, state, changed_at)``.

    The initial snapshot is stored separately, so merges never read or copy the immutable columns,
    and reads join only the updated cases.
    """

    key, event_time, event_id = "case_id", "changed_at", "update_id"
    updated_columns = ("status", "soc", "wage", "state")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._originals = VersionedTable(spark, f"{path}/originals")

    def create(self, applications: DataFrame) -> None:
        self._originals.commit(applications, 0)
        self._create(applications)

    def read(self) -> DataFrame:
        """Return all application columns plus ``last_update_id``, which is null for cases that were never updated."""
        current_df = (
            self._table.read()
            .drop("changed_at")
            .withColumnRenamed("update_id", "last_update_id")
        )
        updated = measure(current_df.filter(col("last_update_id").isNotNull()))
        snapshot_df = self._originals.read()
        details_df = lookup_join(
            snapshot_df.drop(*self.updated_columns), updated, "case_id", "left_semi"
        )
        unchanged_df = lookup_join(snapshot_df, updated, "case_id", "left_anti")
        return updated.frame.join(details_df, "case_id", "left").unionByName(
            unchanged_df, allowMissingColumns=True
        )

    def _rows_for(self, changes: DataFrame) -> DataFrame:
        return changes.select(
            "case_id", "changed_at", "update_id", *self.updated_columns
        )


def merge_documents(
    spark: SparkSession, changes: str, store: str, corpus: str | None = None
) -> None:
    """Merge a Parquet batch of document changes into a persisted index. The first run requires the corpus table."""
    _merge_batch(spark, DocumentIndex(spark, store), changes, corpus)


def merge_edits(
    spark: SparkSession, changes: str, store: str, pages: str | None = None
) -> None:
    """Merge a Parquet batch of page edits into a persisted link table. The first run requires the pages table."""
    _merge_batch(spark, LinkTable(spark, store), changes, pages)


def merge_updates(
    spark: SparkSession, changes: str, store: str, applications: str | None = None
) -> None:
    """Merge a Parquet batch of case updates into a persisted case table. The first run requires the applications."""
    _merge_batch(spark, CaseTable(spark, store), changes, applications)


def _merge_batch(
    spark: SparkSession, table: MergedTable, changes: str, snapshot_path: str | None
) -> None:
    if snapshot_path is not None:
        table.create(spark.read.parquet(snapshot_path))
    table.merge(spark.read.parquet(changes))
