"""Entry points that run the streaming jobs over a landing directory of Parquet event files.

Without an ``interval``, a run processes the events that arrived since the last run and returns the result.
With a trigger interval such as ``"5 minutes"``, it runs until stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ranksmith.sources.tables import PREDICTORS, RESPONSE, SCHEMAS
from ranksmith.streaming.feeds import read_feed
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


def follow_terms(
    spark: SparkSession, feed: str, store: str, interval: str | None = None
) -> DataFrame:
    """Update word counts, document frequencies and IDF from a feed of corpus lines."""
    lines_df = (
        read_feed(spark, feed, SCHEMAS["corpus_lines"])
        .select("file_name", "line")
        .toDF("doc", "text")
    )
    return TermStatistics(spark, store).run(lines_df, interval)


def answer_requests(
    spark: SparkSession, feed: str, store: str, index: str, interval: str | None = None
) -> DataFrame:
    """Run a feed of search requests against a stored index."""
    return RequestAnswers(spark, store, index).run(
        read_feed(spark, feed, SCHEMAS["search_log"]), interval
    )


def raise_alerts(
    spark: SparkSession,
    feed: str,
    store: str,
    queries: str,
    corpus: str,
    interval: str | None = None,
) -> DataFrame:
    """Record an alert when a document in a change feed contains all the words of a saved query."""
    job = QueryAlerts(
        spark, store, spark.read.parquet(queries), spark.read.parquet(corpus)
    )
    return job.run(read_feed(spark, feed, SCHEMAS["corpus_changes"]), interval)


def count_query_words(
    spark: SparkSession, feed: str, store: str, interval: str | None = None
) -> DataFrame:
    """Compute hourly word counts from a feed of search requests."""
    return QueryWordCounts(spark, store).run(
        read_feed(spark, feed, SCHEMAS["search_log"]), interval
    )


def count_backlinks(
    spark: SparkSession, feed: str, store: str, pages: str, interval: str | None = None
) -> DataFrame:
    """Update backlink counts from a feed of page edits."""
    job = BacklinkCounts(spark, store)
    job.create(spark.read.parquet(pages))
    return job.run(read_feed(spark, feed, SCHEMAS["wiki_edits"]), interval)


def fit_months(
    spark: SparkSession, feed: str, store: str, interval: str | None = None
) -> DataFrame:
    """Update monthly least-squares fits from a feed of observations."""
    job = MonthlyRegression(spark, store, RESPONSE, PREDICTORS)
    return job.run(read_feed(spark, feed, SCHEMAS["observations"]), interval)


def learn_updates(
    spark: SparkSession,
    feed: str,
    store: str,
    applications: str,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally train the presence Naive Bayes model on a feed of case updates."""
    job = BayesTrainer(spark, store)
    job.create(spark.read.parquet(applications))
    return job.run(read_feed(spark, feed, SCHEMAS["application_updates"]), interval)


def score_updates(
    spark: SparkSession, feed: str, store: str, model: str, interval: str | None = None
) -> DataFrame:
    """Score a feed of case updates with a saved model and track its daily accuracy."""
    return ApplicationScoring(spark, store, model).run(
        read_feed(spark, feed, SCHEMAS["application_updates"]), interval
    )
