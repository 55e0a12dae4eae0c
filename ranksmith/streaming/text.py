"""Streaming jobs over documents and search requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    explode,
    expr,
    hour,
    lit,
    struct,
    to_date,
)

from ranksmith.functions.numbers import round_for_sorting
from ranksmith.functions.text import inverse_frequency, split_query
from ranksmith.jobs.text import answer_queries
from ranksmith.operators.common.joins import lookup_join
from ranksmith.operators.text.search import tokenize_queries
from ranksmith.operators.text.terms import DOC_MARKER, marked_word_count
from ranksmith.operators.text.tfidf import Vocabulary
from ranksmith.runtime.scratch import checkpoint, measure
from ranksmith.sources.index_store import push_down_word_filter
from ranksmith.sources.logs import LogTable
from ranksmith.sources.patched import CounterTable
from ranksmith.streaming.job import StreamJob


class TermStatistics(StreamJob):
    """Maintain word counts, document frequencies and IDF for a stream of ``(doc, text)``.

    A document's lines may span batches, so the ``(term, doc)`` pairs already counted are stored.
    Each batch is deduplicated only against the pairs of its own documents, reading no further
    back than the earliest batch in which one of those documents appeared.
    """

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        self._pairs = LogTable(spark, f"{store}/pairs", ["version", "term"])
        self._terms = CounterTable(spark, f"{store}/terms", ["term"])

    def apply(self, batch_df: DataFrame, version: int) -> None:
        counts_df = checkpoint(marked_word_count(batch_df))
        pairs_df = counts_df.select("term", "doc")
        if self._pairs.versions(before=version):
            pairs_df = self._not_yet_counted(pairs_df, version)
        # Sorting by term puts the document markers first, so a scan for them can skip the remaining data.
        self._pairs.commit(
            pairs_df.sortWithinPartitions("term").withColumn("version", lit(version)),
            version,
        )
        doc_freq_deltas_df = self._pairs.read(before=version + 1).select(
            "term", lit(0), lit(1)
        )
        deltas_df = counts_df.select("term", "n", lit(0).alias("df")).union(
            doc_freq_deltas_df
        )
        self._terms.commit(
            deltas_df.groupBy("term").agg(
                F.sum("n").alias("n"), F.sum("df").alias("df")
            ),
            version,
        )

    def read(self) -> DataFrame:
        """Return ``(term, n, df, idf)``."""
        terms_df = self._terms.read()
        marker_row = terms_df.filter(col("term") == DOC_MARKER).first()
        n_docs = marker_row.df if marker_row else 0
        return terms_df.filter(col("term") != DOC_MARKER).withColumn(
            "idf", inverse_frequency(n_docs, "df")
        )

    def _not_yet_counted(self, pairs_df: DataFrame, version: int) -> DataFrame:
        is_marker = col("term") == DOC_MARKER
        history_df = self._pairs.read_all(before=version)
        seen_docs = measure(
            history_df.filter(is_marker).join(
                pairs_df.filter(is_marker), "doc", "left_semi"
            ),
            since=F.min("version"),
        )
        if not seen_docs.rows:
            return pairs_df
        seen_pairs_df = lookup_join(
            history_df.filter(col("version") >= seen_docs.totals["since"]),
            seen_docs,
            "doc",
            "left_semi",
        )
        return pairs_df.join(seen_pairs_df, ["term", "doc"], "left_anti")


class RequestAnswers(StreamJob):
    """Run a stream of ``(request_id, query_text)`` requests against the index stored at ``index``.

    Most requests repeat a popular query and the index is static, so results are cached by query
    text and each distinct query is executed only once.
    """

    event_id = "request_id"

    def __init__(self, spark: SparkSession, store: str, index: str):
        super().__init__(spark, store)
        self._index = index
        self._outcomes = LogTable(spark, f"{store}/outcomes", ["query_text"])
        self._answers = LogTable(spark, f"{store}/answers", ["request_id"])

    def apply(self, batch_df: DataFrame, version: int) -> None:
        distinct_queries = measure(
            batch_df.dropna(subset=["query_text"])
            .groupBy("query_text")
            .agg(F.min("request_id").alias("query_id"))
        )
        new_queries_df = distinct_queries.frame
        cached_df = None
        if self._outcomes.versions(before=version):
            history_df = push_down_word_filter(
                self._outcomes.read_all(before=version), distinct_queries, "query_text"
            )
            cached_df = checkpoint(
                lookup_join(history_df, distinct_queries, "query_text", "left_semi")
            )
            new_queries_df = new_queries_df.join(cached_df, "query_text", "left_anti")
        self._outcomes.commit(self._search(new_queries_df), version)
        new_results_df = self._outcomes.read(before=version + 1)
        responses_df = lookup_join(
            batch_df,
            (
                new_results_df
                if cached_df is None
                else new_results_df.unionByName(cached_df)
            ),
            "query_text",
            "left",
        )
        self._answers.commit(
            responses_df.select(
                "request_id", "n_hits", "best_file", "best_score"
            ).fillna({"n_hits": 0}),
            version,
        )

    def _search(self, queries_df: DataFrame) -> DataFrame:
        top_hit = F.min(struct(-round_for_sorting("score"), "doc", "score"))
        results_df = (
            answer_queries(queries_df, self._index)
            .groupBy("query_id")
            .agg(
                count("*").alias("n_hits"),
                top_hit["doc"].alias("best_file"),
                top_hit["score"].alias("best_score"),
            )
        )
        return queries_df.join(results_df, "query_id", "left").drop("query_id")

    def read(self) -> DataFrame:
        """Return ``(request_id, n_hits, best_file, best_score)``."""
        return self._answers.read_all()


class QueryAlerts(StreamJob):
    """Record an alert when a new or updated document contains all the words of one of the saved ``queries``.

    The input stream is ``(change_id, file_name, removed, body)``. Scores use document frequencies
    computed once from ``corpus_df``; an out-of-vocabulary word gets a document frequency of 1.
    """

    event_id = "change_id"

    def __init__(
        self, spark: SparkSession, store: str, queries: DataFrame, corpus_df: DataFrame
    ):
        super().__init__(spark, store)
        self._alerts = LogTable(spark, f"{store}/alerts", ["query_id"])
        query_terms = tokenize_queries(queries)
        vocabulary = Vocabulary.of(marked_word_count(corpus_df, query_terms))
        self._words = measure(
            lookup_join(query_terms, vocabulary.terms, "term", "left").fillna({"df": 1})
        )
        self._weight = vocabulary.weight()

    def apply(self, batch_df: DataFrame, version: int) -> None:
        upserts_df = batch_df.filter(~col("removed")).select(
            "change_id", "file_name", col("body").alias("text")
        )
        counts_df = marked_word_count(upserts_df, self._words)
        alerts_df = (
            lookup_join(counts_df, self._words, "term")
            .groupBy("change_id", "file_name", "query_id", "n_words")
            .agg(
                count("*").alias("n_found"),
                F.sum(col("repeats") * self._weight).alias("score"),
            )
            .filter(col("n_found") == col("n_words"))
        )
        self._alerts.commit(
            alerts_df.select("change_id", "query_id", "file_name", "score"), version
        )

    def read(self) -> DataFrame:
        """Return ``(change_id, query_id, file_name, score)``."""
        return self._alerts.read_all()


class QueryWordCounts(StreamJob):
    """Maintain hourly word counts for a stream of ``(request_id, query_text, asked_at, received_at)``.

    Each batch increments the stored counts, so a request updates its event-time hour however late it arrives.
    """

    event_id = "request_id"

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        self._counts = CounterTable(
            spark, f"{store}/counts", ["asked_on", "asked_hour", "word"]
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        words_df = batch_df.select(
            to_date("asked_at").alias("asked_on"),
            hour("asked_at").alias("asked_hour"),
            explode(array_distinct(split_query("query_text"))).alias("word"),
            expr("received_at > asked_at + INTERVAL 1 HOUR").alias("is_late"),
        )
        counts_df = words_df.groupBy("asked_on", "asked_hour", "word").agg(
            count("*").alias("n_requests"), count_if("is_late").alias("n_late")
        )
        self._counts.commit(counts_df, version)

    def read(self) -> DataFrame:
        """Return ``(asked_on, asked_hour, word, n_requests, n_late)``; late means delayed by over an hour."""
        return self._counts.read()
