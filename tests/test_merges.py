"""Tests that merges produce the same table when change feeds are split, replayed, reordered or interrupted."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from ranksmith.jobs import wiki
from ranksmith.jobs.merges import CaseTable, DocumentIndex, LinkTable
from ranksmith.operators.common.changes import split_by_arrival
from ranksmith.plans import inputs, merges_sql
from ranksmith.sources.tables import read_table
from ranksmith.sources.versioned import VersionedTable
from tests.support import assert_same_rows, frame, collect_rows, run_sql


def register(spark, data_dir):
    return read_table(spark, data_dir, "applications")


@pytest.mark.parametrize(
    ("kind", "originals", "feed", "sql"),
    [
        (DocumentIndex, inputs.corpus, "corpus_changes", merges_sql.MERGED_INDEX),
        (LinkTable, inputs.wiki_pages, "wiki_edits", merges_sql.MERGED_LINKS),
        (CaseTable, register, "application_updates", merges_sql.MERGED_REGISTER),
    ],
    ids=["index", "links", "register"],
)
def test_merge_handles_out_of_order_replayed_and_failed_batches(
    spark, awkward_dir, tmp_path, kind, originals, feed, sql
):
    def open_table():
        return kind(spark, str(tmp_path))

    first_batch, second_batch, third_batch = split_by_arrival(
        read_table(spark, awkward_dir, feed), 3
    )
    open_table().create(originals(spark, awkward_dir))
    open_table().merge(third_batch)

    rows_before_failure = collect_rows(open_table().read())
    with pytest.raises((PySparkException, Py4JJavaError), match="power cut"):
        open_table().merge(second_batch.filter(raise_error("power cut").isNull()))
    assert_same_rows(open_table().read(), rows_before_failure)

    for batch in (second_batch, third_batch, first_batch):
        open_table().merge(batch)
    open_table().create(originals(spark, awkward_dir))
    columns, expected = run_sql(awkward_dir, sql)
    assert_same_rows(open_table().read().select(*columns), expected)


def test_failed_refresh_preserves_committed_ranks(spark, tmp_path, monkeypatch):
    ranks = frame(spark, "node string, page_rank double", [("A", 1.0)])
    ranks_table = VersionedTable(spark, str(tmp_path))
    ranks_table.commit(ranks)
    failing_df = ranks_table.read().withColumn(
        "page_rank", raise_error("power cut").cast("double")
    )
    monkeypatch.setattr(wiki, "refreshed_pagerank", lambda *_: failing_df)
    with pytest.raises((PySparkException, Py4JJavaError), match="power cut"):
        wiki.refresh_ranks(
            ranks_table,
            frame(spark, "src string, dst string, n_links bigint", [("A", "B", 1)]),
        )
    assert_same_rows(VersionedTable(spark, str(tmp_path)).read(), ranks)
