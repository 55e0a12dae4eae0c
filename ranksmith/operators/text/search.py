"""Keyword search over a TF-IDF index ``(term, doc, tfidf)``.

Queries are a DataFrame ``(query_id, query_text)``. Query text is split on spaces and not lowercased,
so a capitalised word matches nothing. Terms are combined with OR, and a repeated term counts each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    size,
    when,
)

from ranksmith.functions.text import may_contain_any, split_query
from ranksmith.operators.common.joins import lookup_join
from ranksmith.operators.common.ordering import order_by_score_desc, top_k
from ranksmith.operators.text.terms import marked_word_count
from ranksmith.operators.text.tfidf import (
    compute_document_frequency,
    compute_document_norms,
    tfidf,
)
from ranksmith.runtime.scratch import MaterializedTable, measure


def create_single_query(spark: SparkSession, text: str) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        col("id").alias("query_id"), lit(text).alias("query_text")
    )


def tokenize_queries(queries: DataFrame) -> MaterializedTable:
    """Return ``(query_id, term, repeats, n_words)``, where ``n_words`` is the query's distinct term count."""
    words = split_query("query_text")
    return measure(
        queries.select(
            "query_id",
            size(array_distinct(words)).alias("n_words"),
            words.alias("words"),
        )
        .select("query_id", "n_words", explode("words").alias("term"))
        .groupBy("query_id", "term", "n_words")
        .agg(count("*").cast("int").alias("repeats"))
    )


def match_terms(index: DataFrame, query_terms: MaterializedTable) -> DataFrame:
    """Return one row per query term and matching document, with the term's ``contribution`` to the score."""
    return lookup_join(index, query_terms, "term").withColumn(
        "contribution", col("repeats") * col("tfidf")
    )


def search(index: DataFrame, query_terms: MaterializedTable) -> DataFrame:
    """Return ``(query_id, doc, score)`` for every document that contains a query term."""
    return (
        match_terms(index, query_terms)
        .groupBy("query_id", "doc")
        .agg(F.sum("contribution").alias("score"))
    )


def search_corpus(docs: DataFrame, text: str) -> DataFrame:
    """Return ``(doc, score)`` for one query without a prebuilt index. Rows that cannot match are not tokenized."""
    query_terms = tokenize_queries(create_single_query(docs.sparkSession, text))
    candidate_text = when(
        may_contain_any(col("text"), sorted(set(text.split(" ")) - {""})), col("text")
    )
    return search(
        tfidf(docs.withColumn("text", candidate_text), wanted=query_terms), query_terms
    ).select("doc", "score")


def explain_scores(index: DataFrame, query_terms: MaterializedTable) -> DataFrame:
    """Break down each score by term as ``(query_id, doc, term, repeats, contribution, has_all_words)``."""
    has_all_words = count("*").over(Window.partitionBy("query_id", "doc")) == col(
        "n_words"
    )
    return match_terms(index, query_terms).select(
        "query_id",
        "doc",
        "term",
        "repeats",
        "contribution",
        has_all_words.alias("has_all_words"),
    )


def get_top_documents(scores: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` rows per query, with their rank in ``place``. Ties go to the smaller document key."""
    return top_k(scores, ["query_id"], order_by_score_desc("score", "doc"), k)


def get_top_documents_with_hit_count(scores: DataFrame, k: int = 10) -> DataFrame:
    """Like :func:`get_top_documents`, adding ``n_hits``, the total number of documents that match the query."""
    # Count scores rather than rows so that both sides need the same shuffle, which Spark then reuses.
    hit_counts = scores.groupBy("query_id").agg(count("score").alias("n_hits"))
    return get_top_documents(scores, k).join(hit_counts, "query_id")


def length_normalized_search(
    index: DataFrame, query_terms: MaterializedTable
) -> DataFrame:
    """Like :func:`search`, but divide each score by the document's L2 norm. Requires the full index."""
    scores = search(index, query_terms).join(compute_document_norms(index), "doc")
    return scores.select(
        "query_id", "doc", (col("score") / col("length")).alias("score")
    )


def find_unmatched_words(requests: DataFrame, docs: DataFrame) -> DataFrame:
    """Return ``(word, n_requests, df_if_lowered)`` for the out-of-vocabulary words in ``query_text``.

    ``df_if_lowered`` is the number of documents that the word would have matched if lowercased.
    """
    query_words = measure(
        requests.select(
            explode(array_distinct(split_query("query_text"))).alias("word")
        )
        .groupBy("word")
        .agg(count("*").alias("n_requests"))
        .withColumn("term", lower("word"))
    )
    doc_freqs = compute_document_frequency(marked_word_count(docs, query_words))
    # Terms are lowercase, so a word matches only if it is already lowercase and occurs in the corpus.
    return (
        query_words.frame.join(doc_freqs, "term", "left")
        .filter(col("df").isNull() | (col("word") != col("term")))
        .select("word", "n_requests", coalesce("df", lit(0)).alias("df_if_lowered"))
    )
