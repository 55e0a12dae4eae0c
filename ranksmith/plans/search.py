"""Queries that search the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ranksmith.jobs import text as jobs
from ranksmith.operators.text import concepts, search
from ranksmith.operators.text.phrases import find_phrase_matches
from ranksmith.operators.text.tfidf import tfidf
from ranksmith.operators.text.vectors import DocumentVectors
from ranksmith.plans.inputs import (
    export_as_text_files,
    rename_doc_to_file_name,
    corpus,
    build_corpus_index,
    load_saved_query_words,
)
from ranksmith.runtime.scratch import new_scratch_path
from ranksmith.sources.index_store import save_index
from ranksmith.sources.tables import read_for_parsing, read_table

# Covers a repeated word, a capitalized word that cannot match the lowercase index, and a punctuation term.
EXAMPLE_QUERY = "river stone river Harbor ="

# Definite articles from three languages, including one duplicate and one capitalized variant.
MULTILINGUAL_QUERY = "the der los der The"


def keyword_search_job(
    spark: SparkSession, data_dir: str, query: str = EXAMPLE_QUERY
) -> DataFrame:
    """Score a directory of text files against a keyword query and write the results to an output directory."""
    input_dir = export_as_text_files(spark, data_dir, "corpus_lines")
    return rename_doc_to_file_name(
        jobs.search_folder(spark, input_dir, new_scratch_path(spark, "scores"), query)
    )


def documents_search(
    spark: SparkSession, data_dir: str, query: str = MULTILINGUAL_QUERY
) -> DataFrame:
    """Score a table of full documents with numeric IDs against a keyword query."""
    documents = read_for_parsing(spark, data_dir, "documents").toDF("doc", "text")
    return search.search_corpus(documents, query).withColumnRenamed("doc", "doc_id")


def saved_index_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the index once, then score the files for all saved queries using only the saved index."""
    index_path = new_scratch_path(spark, "index")
    save_index(build_corpus_index(spark, data_dir), index_path)
    return rename_doc_to_file_name(
        jobs.answer_queries(read_table(spark, data_dir, "saved_queries"), index_path)
    )


def search_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten files and the total hit count for each saved query."""
    query_words = load_saved_query_words(spark, data_dir)
    index = tfidf(corpus(spark, data_dir), wanted=query_words)
    top_documents = search.get_top_documents_with_hit_count(
        search.search(index, query_words)
    )
    return rename_doc_to_file_name(
        top_documents.select("query_id", "place", "doc", "score", "n_hits")
    )


def search_match_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each file's score by saved query word and flag the files that contain all of a query's words."""
    query_words = load_saved_query_words(spark, data_dir)
    index = tfidf(corpus(spark, data_dir), wanted=query_words)
    return rename_doc_to_file_name(search.explain_scores(index, query_words))


def search_length_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten files for each saved query, normalizing by length so that long files do not dominate."""
    scores = search.length_normalized_search(
        build_corpus_index(spark, data_dir), load_saved_query_words(spark, data_dir)
    )
    return rename_doc_to_file_name(
        search.get_top_documents(scores).select("query_id", "place", "doc", "score")
    )


def phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the files that contain each saved query as an exact phrase, including matches that span lines."""
    lines = read_for_parsing(spark, data_dir, "corpus_lines").toDF(
        "doc", "line_no", "text"
    )
    return rename_doc_to_file_name(
        find_phrase_matches(lines, read_table(spark, data_dir, "saved_queries"))
    )


def unmatched_query_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find search log words with no matches, and count the files each would match if lowercased."""
    requests = (
        read_table(spark, data_dir, "search_log")
        .select("request_id", "query_text")
        .distinct()
    )
    return search.find_unmatched_words(requests, corpus(spark, data_dir))


def latent_semantic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar files for each saved query using latent semantic analysis (LSA).

    ``shared_words`` is 0 for a file that keyword search could not have found.
    """
    lsa_model = concepts.fit_lsa(DocumentVectors.of(corpus(spark, data_dir)))
    return rename_doc_to_file_name(
        concepts.search_lsa(lsa_model, load_saved_query_words(spark, data_dir))
    )
