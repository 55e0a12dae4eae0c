"""Every streaming job gives the batch result after a crash, with events shuffled and repeated across batches."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ranksmith.operators.classification.bayes import fit_presence_nb
from ranksmith.plans import inputs, streams_sql
from ranksmith.sources.index_store import save_index
from ranksmith.sources.model_store import save_bayes_model
from ranksmith.sources.tables import (
    PREDICTORS,
    RESPONSE,
    SCHEMAS,
    read_table,
    get_table_path,
)
from ranksmith.sources.versioned import VersionedTable
from ranksmith.streaming.feeds import read_feed, replay_as_stream
from ranksmith.streaming.links import BacklinkCounts
from ranksmith.streaming.models import (
    ApplicationScoring,
    BayesTrainer,
    MonthlyRegression,
)
from ranksmith.streaming.text import (
    QueryAlerts,
    QueryWordCounts,
    RequestAnswers,
    TermStatistics,
)
from tests.support import assert_matches_sql, collect_rows

JOBS = {
    TermStatistics: ("corpus_lines", streams_sql.TERM_STATISTICS),
    RequestAnswers: ("search_log", streams_sql.REQUEST_RESULTS),
    QueryAlerts: ("corpus_changes", streams_sql.ALERTS),
    QueryWordCounts: ("search_log", streams_sql.HOURLY_WORD_COUNTS),
    BacklinkCounts: ("wiki_edits", streams_sql.BACKLINK_COUNTS),
    MonthlyRegression: ("observations", streams_sql.MONTHLY_COEFFICIENTS),
    BayesTrainer: ("application_updates", streams_sql.CURRENT_PRESENCE_MODEL),
    ApplicationScoring: ("application_updates", streams_sql.DAILY_ACCURACY),
}


@pytest.fixture(scope="module")
def open_job(spark, awkward_dir, tmp_path_factory):
    """Opens a job on a store, as a freshly started application would."""
    shared = tmp_path_factory.mktemp("shared")
    save_index(inputs.build_corpus_index(spark, awkward_dir), str(shared / "index"))
    save_bayes_model(
        fit_presence_nb(inputs.compute_training_counts(spark, awkward_dir)),
        str(shared / "model"),
    )
    arguments = {
        RequestAnswers: [str(shared / "index")],
        QueryAlerts: [
            read_table(spark, awkward_dir, "saved_queries"),
            inputs.corpus(spark, awkward_dir),
        ],
        MonthlyRegression: [RESPONSE, PREDICTORS],
        ApplicationScoring: [str(shared / "model")],
    }
    starting_points = {
        BacklinkCounts: inputs.wiki_pages(spark, awkward_dir),
        BayesTrainer: read_table(spark, awkward_dir, "applications"),
    }

    def open_job(kind, store):
        job = kind(spark, str(store), *arguments.get(kind, []))
        if kind in starting_points:
            job.create(starting_points[kind])
        return job

    return open_job


def write_feed_parts(data_dir, table, folder, parts):
    """Put some of the three random parts of a table into a feed folder."""
    rows = pq.read_table(get_table_path(data_dir, table))
    owners = random.Random(7).choices(range(3), k=rows.num_rows)
    folder.mkdir(exist_ok=True)
    for part in parts:
        pq.write_table(
            rows.filter([owner == part for owner in owners]),
            folder / f"part-{part}.parquet",
        )


@pytest.mark.parametrize("kind", JOBS, ids=lambda kind: kind.__name__)
def test_nothing_is_lost_or_counted_twice_after_a_crash(
    spark, awkward_dir, tmp_path, monkeypatch, open_job, kind
):
    table, sql = JOBS[kind]

    def catch_up():
        events = read_feed(
            spark, str(tmp_path / "feed"), SCHEMAS[table], files_per_batch=1
        )
        if kind is TermStatistics:
            events = events.select("file_name", "line").toDF("doc", "text")
        return open_job(kind, tmp_path / "store").run(events)

    def commit_then_crash(self, rows, version=None):
        commit(self, rows, version)
        if version == 2:
            raise OSError("power cut")

    write_feed_parts(awkward_dir, table, tmp_path / "feed", [0])
    assert collect_rows(catch_up())

    write_feed_parts(awkward_dir, table, tmp_path / "feed", [1, 2])
    commit = VersionedTable.commit
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(VersionedTable, "commit", commit_then_crash)
        catch_up()
    assert_matches_sql(catch_up(), awkward_dir, sql)


def test_every_update_is_either_predicted_or_quarantined_once(
    spark, awkward_dir, tmp_path, open_job
):
    updates = read_table(spark, awkward_dir, "application_updates")
    job = open_job(ApplicationScoring, tmp_path / "store")
    job.run(replay_as_stream(updates, ["received_at"], str(tmp_path / "feed")))
    handled = [
        collect_rows(table.read_all().select("update_id"))
        for table in (job.predictions, job.quarantine)
    ]
    assert all(handled) and sorted(sum(handled, [])) == sorted(
        set(collect_rows(updates.select("update_id")))
    )
    assert job.predictions.versions() == [1, 2, 3]
    assert max(collect_rows(job.predictions.read(before=2))) < min(
        collect_rows(job.predictions.read())
    )


def test_a_running_job_picks_up_new_files(spark, awkward_dir, tmp_path, open_job):
    write_feed_parts(awkward_dir, "search_log", tmp_path / "feed", [0])
    job = open_job(QueryWordCounts, tmp_path / "store")
    query = job.start(
        read_feed(spark, str(tmp_path / "feed"), SCHEMAS["search_log"]),
        interval="200 milliseconds",
    )
    try:
        query.processAllAvailable()
        write_feed_parts(awkward_dir, "search_log", tmp_path / "waiting", [1, 2])
        for file in (tmp_path / "waiting").iterdir():
            (tmp_path / "feed" / file.name).hardlink_to(file)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(job.read(), awkward_dir, streams_sql.HOURLY_WORD_COUNTS)
