"""Streaming jobs over wiki edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ranksmith.jobs.merges import LinkTable
from ranksmith.sources.patched import CounterTable
from ranksmith.streaming.job import StreamJob


class BacklinkCounts(StreamJob):
    """Count links and source pages per target from a stream of ``(edit_id, title, removed, body, edited_at)``.

    Each batch adds the new links of the changed pages and retracts their previous links.
    """

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        self._links = LinkTable(spark, f"{store}/links")
        self._counts = CounterTable(spark, f"{store}/counts", ["dst"])

    def create(self, pages_df: DataFrame) -> None:
        """Initialize the store from the pages of a dump. No-op if it is already initialized."""
        self._links.create(pages_df)
        if self._counts.latest() is None:
            self._add(self._links.read().withColumn("sign", lit(1)), 0)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        self._links.merge(batch_df, version)
        self._add(
            self._links.difference(version).filter(col("dst").isNotNull()), version
        )

    def read(self) -> DataFrame:
        """Return ``(dst, n_links, n_sources)`` for each target with at least one link."""
        return self._counts.read()

    def _add(self, link_changes_df: DataFrame, version: int) -> None:
        deltas_df = link_changes_df.groupBy("dst").agg(
            F.sum(col("sign") * col("n_links")).alias("n_links"),
            F.sum("sign").alias("n_sources"),
        )
        self._counts.commit(deltas_df, version)
