"""Queries that replay a stored table through a streaming job and return the job's final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ranksmith.operators.classification.bayes import fit_presence_nb
from ranksmith.plans.inputs import (
    corpus,
    build_corpus_index,
    compute_training_counts,
    wiki_pages,
)
from ranksmith.runtime.scratch import new_scratch_path
from ranksmith.sources.index_store import save_index
from ranksmith.sources.model_store import save_bayes_model
from ranksmith.sources.tables import PREDICTORS, RESPONSE, read_table
from ranksmith.streaming.feeds import replay_as_stream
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


def stream_term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update word counts, document frequencies and IDF from a stream of corpus lines."""
    lines = _replay_table(spark, data_dir, "corpus_lines", "file_name", "line_no")
    job = TermStatistics(spark, new_scratch_path(spark, "term-statistics"))
    return job.run(lines.select("file_name", "line").toDF("doc", "text"))


def stream_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hit count and top-scoring file for each search request, using a saved index."""
    index_path = new_scratch_path(spark, "index")
    save_index(build_corpus_index(spark, data_dir), index_path)
    job = RequestAnswers(spark, new_scratch_path(spark, "answers"), index_path)
    return job.run(
        _replay_table(spark, data_dir, "search_log", "received_at", "request_id")
    )


def stream_saved_query_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each new or updated document that contains all the words of a saved query."""
    queries = read_table(spark, data_dir, "saved_queries")
    job = QueryAlerts(
        spark, new_scratch_path(spark, "alerts"), queries, corpus(spark, data_dir)
    )
    return job.run(
        _replay_table(spark, data_dir, "corpus_changes", "received_at", "change_id")
    )


def stream_query_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count search requests per query word and hour."""
    job = QueryWordCounts(spark, new_scratch_path(spark, "query-words"))
    return job.run(
        _replay_table(spark, data_dir, "search_log", "received_at", "request_id")
    )


def stream_backlink_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each link target's backlink counts from a stream of page edits."""
    job = BacklinkCounts(spark, new_scratch_path(spark, "backlink-counts"))
    job.create(wiki_pages(spark, data_dir))
    return job.run(
        _replay_table(spark, data_dir, "wiki_edits", "received_at", "edit_id")
    )


def stream_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally fit one least-squares model per month from a stream of observations."""
    job = MonthlyRegression(
        spark, new_scratch_path(spark, "monthly-fits"), RESPONSE, PREDICTORS
    )
    return job.run(_replay_table(spark, data_dir, "observations", "obs_id"))


def stream_bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally train the presence-based Naive Bayes model from a stream of application updates."""
    job = BayesTrainer(spark, new_scratch_path(spark, "bayes-counts"))
    job.create(read_table(spark, data_dir, "applications"))
    return job.run(
        _replay_table(
            spark, data_dir, "application_updates", "received_at", "update_id"
        )
    )


def stream_application_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streaming case updates with a fixed model and report daily accuracy and unseen-category counts."""
    model_path = new_scratch_path(spark, "bayes-model")
    save_bayes_model(
        fit_presence_nb(compute_training_counts(spark, data_dir)), model_path
    )
    job = ApplicationScoring(spark, new_scratch_path(spark, "scoring"), model_path)
    return job.run(
        _replay_table(
            spark, data_dir, "application_updates", "received_at", "update_id"
        )
    )


def _replay_table(
    spark: SparkSession, data_dir: str, table: str, *arrival: str
) -> DataFrame:
    return replay_as_stream(
        read_table(spark, data_dir, table),
        list(arrival),
        new_scratch_path(spark, table),
    )
