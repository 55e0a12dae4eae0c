"""Queries for corpus term statistics and term weighting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ranksmith.jobs import text as jobs
from ranksmith.operators.common.ordering import order_by_score_desc, top_k
from ranksmith.operators.text import (
    clusters,
    neighbours,
    sketches,
    terms,
    tfidf,
    topics,
)
from ranksmith.operators.text.vectors import DocumentVectors
from ranksmith.plans.inputs import (
    export_as_text_files,
    rename_doc_to_file_name,
    corpus,
    build_corpus_index,
)
from ranksmith.runtime.scratch import new_scratch_path
from ranksmith.sources.tables import read_for_parsing, read_table


def corpus_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the corpus text files into a table and return each file's line and character counts."""
    ingested_df = jobs.ingest_corpus(
        spark,
        export_as_text_files(spark, data_dir, "corpus_lines"),
        new_scratch_path(spark, "corpus"),
    )
    return rename_doc_to_file_name(terms.compute_document_sizes(ingested_df))


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each line into lowercase terms with their positions."""
    return terms.tokenize(
        read_for_parsing(spark, data_dir, "corpus_lines").withColumnRenamed(
            "line", "text"
        )
    )


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count terms per file for a directory of text files and write sorted text output."""
    input_dir = export_as_text_files(spark, data_dir, "corpus_lines")
    return rename_doc_to_file_name(
        jobs.count_words(spark, input_dir, new_scratch_path(spark, "word-counts"))
    )


def word_count_cased(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count terms per file case-sensitively, so that proper nouns are counted separately from common words."""
    return rename_doc_to_file_name(
        terms.count_doc_terms(corpus(spark, data_dir), lowercase=False)
    )


def term_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log-scaled term frequencies for a directory of text files and write sorted text output."""
    input_dir = export_as_text_files(spark, data_dir, "corpus_lines")
    return rename_doc_to_file_name(
        jobs.weigh_term_frequencies(
            spark, input_dir, new_scratch_path(spark, "term-frequencies")
        )
    )


def tfidf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for a directory of text files and write sorted text output."""
    input_dir = export_as_text_files(spark, data_dir, "corpus_lines")
    return rename_doc_to_file_name(
        jobs.weigh_tfidf(spark, input_dir, new_scratch_path(spark, "tfidf"))
    )


def inverse_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vocabulary with each term's document frequency and both IDF variants."""
    return tfidf.compute_idf(corpus(spark, data_dir))


def documents_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term counts and both TF-IDF variants for a table of full documents with numeric IDs."""
    documents = read_for_parsing(spark, data_dir, "documents").toDF("doc", "text")
    postings, vocabulary = tfidf.build_postings(
        terms.count_marked_terms_by_row(documents)
    )
    weight_cols = [
        vocabulary.weight().alias("tfidf"),
        vocabulary.weight("exact").alias("tfidf_exact"),
    ]
    return postings.select("term", col("doc").alias("doc_id"), "n", *weight_cols)


def document_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` terms in each file by TF-IDF."""
    top_terms = top_k(
        build_corpus_index(spark, data_dir),
        ["doc"],
        order_by_score_desc("tfidf", "term"),
        k,
    )
    return rename_doc_to_file_name(top_terms.select("doc", "place", "term", "tfidf"))


def approx_index_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the document count, vocabulary size and posting count without building the index."""
    return sketches.estimate_index_size(corpus(spark, data_dir))


def frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms that make up at least 0.1% of all tokens, to identify stop-word candidates and hot keys."""
    return sketches.find_frequent_terms(corpus(spark, data_dir))


def topic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each file's topic with a classifier trained on the manually labeled files."""
    labels = read_table(spark, data_dir, "corpus_topics").toDF("doc", "topic")
    return rename_doc_to_file_name(
        topics.classify_topics(corpus(spark, data_dir), labels)
    )


def document_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the files into eight clusters by their TF-IDF vectors."""
    return rename_doc_to_file_name(
        clusters.cluster_documents(DocumentVectors.of(corpus(spark, data_dir)))
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar files for each file."""
    return rename_doc_to_file_name(
        neighbours.find_similar_documents(DocumentVectors.of(corpus(spark, data_dir)))
    )
