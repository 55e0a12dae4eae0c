"""Jobs over a directory of text files, where each file is one document identified by its base name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ranksmith.functions.text import IdfForm
from ranksmith.jobs.folders import folder_job
from ranksmith.operators.text.search import (
    tokenize_queries,
    search,
    search_corpus,
    create_single_query,
)
from ranksmith.operators.text.terms import count_doc_terms, compute_term_frequency
from ranksmith.operators.text.tfidf import tfidf
from ranksmith.runtime.locations import HadoopPath
from ranksmith.runtime.scratch import checkpoint, clears_checkpoints
from ranksmith.sources.index_store import load_index, push_down_word_filter, save_index
from ranksmith.sources.keyed_text import write_keyed_text
from ranksmith.sources.output_folder import check_output_path
from ranksmith.sources.text_files import (
    balanced_text_splits,
    read_corpus,
    read_document_lines,
)


@clears_checkpoints
def count_words(
    spark: SparkSession, source: str, output: str, keep_case: bool = False
) -> DataFrame:
    """Write per-document term counts as sorted lines of ``term#####file<TAB>count``."""
    with folder_job(spark, output) as staging_dir:
        counts = count_doc_terms(
            read_document_lines(spark, source), lowercase=not keep_case
        )
        return _export_key_values(checkpoint(counts), staging_dir)


@clears_checkpoints
def weigh_term_frequencies(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write log-scaled term frequencies as sorted lines of ``term#####file<TAB>tf``."""
    with folder_job(spark, output) as staging_dir:
        return _export_key_values(
            checkpoint(compute_term_frequency(read_document_lines(spark, source))),
            staging_dir,
        )


@clears_checkpoints
def weigh_tfidf(
    spark: SparkSession, source: str, output: str, idf: IdfForm = "floor"
) -> DataFrame:
    """Write TF-IDF weights as sorted lines of ``term#####file<TAB>tfidf``."""
    with folder_job(spark, output) as staging_dir:
        return _export_key_values(tfidf(read_corpus(spark, source), idf), staging_dir)


@clears_checkpoints
def search_folder(
    spark: SparkSession, source: str, output: str, query: str
) -> DataFrame:
    """Score documents against a keyword query and write ``file<TAB>score`` lines sorted by file name."""
    with folder_job(spark, output) as staging_dir:
        return _export_key_values(
            checkpoint(search_corpus(read_corpus(spark, source), query)), staging_dir
        )


def ingest_corpus(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load a directory of text files into a Parquet table ``(doc, text)``.

    The table has one row per line, so a document never has to fit in a single row, plus one row with
    null text per document, so that empty files are preserved.
    """
    with folder_job(spark, output) as staging_dir:
        documents = read_corpus(spark, source)
        # Many small input files produce many small partitions; rebalance to avoid writing small output files.
        documents.hint("rebalance").write.mode("append").parquet(str(staging_dir))
    return spark.read.schema(documents.schema).parquet(output)


@clears_checkpoints
def build_index(
    spark: SparkSession, source: str, index: str, replace: bool = False
) -> DataFrame:
    """Build and save a TF-IDF index of a directory of text files for reuse across searches."""
    check_output_path(spark, index, replace)
    with balanced_text_splits(spark):
        save_index(tfidf(read_corpus(spark, source)), index, replace)
    return load_index(spark, index)


def answer_queries(queries: DataFrame, index: str) -> DataFrame:
    """Return ``(query_id, doc, score)`` for ``(query_id, query_text)`` rows, using only the saved index."""
    query_terms = tokenize_queries(queries)
    return search(
        push_down_word_filter(load_index(queries.sparkSession, index), query_terms),
        query_terms,
    )


@clears_checkpoints
def search_index(spark: SparkSession, index: str, output: str, query: str) -> DataFrame:
    """Run a keyword query against a saved index and write ``file<TAB>score`` lines sorted by file name."""
    with folder_job(spark, output) as staging_dir:
        scores = answer_queries(create_single_query(spark, query), index).drop(
            "query_id"
        )
        return _export_key_values(checkpoint(scores), staging_dir)


def _export_key_values(df: DataFrame, output_dir: HadoopPath) -> DataFrame:
    """Write ``df`` as key-value text and return it unchanged. The last column is the value; the rest form the key."""
    *key_columns, value_column = df.columns
    write_keyed_text(df, str(output_dir), key_columns, value_column)
    return df
