"""Load the tables in a data directory and prepare them as inputs for operators and jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ranksmith.operators.classification.bayes import count_training_cells
from ranksmith.operators.classification.features import count_cells, to_cases
from ranksmith.operators.common.sampling import train_test_split
from ranksmith.operators.graph.links import LinkGraph
from ranksmith.operators.graph.pages import extract_pages
from ranksmith.operators.text.search import tokenize_queries
from ranksmith.operators.text.tfidf import tfidf
from ranksmith.runtime.scratch import MaterializedTable, new_scratch_path
from ranksmith.sources.line_files import write_line_files
from ranksmith.sources.tables import read_for_parsing, read_table


def export_as_text_files(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Export a table of lines as text files and return the output directory."""
    output_dir = new_scratch_path(spark, table_name)
    write_line_files(read_table(spark, data_dir, table_name), output_dir)
    return output_dir


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_for_parsing(spark, data_dir, "corpus_lines")
        .select("file_name", "line")
        .toDF("doc", "text")
    )


def build_corpus_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return tfidf(corpus(spark, data_dir))


def rename_doc_to_file_name(df: DataFrame) -> DataFrame:
    """Rename the ``doc`` column back to ``file_name`` to match the source tables."""
    return df.withColumnRenamed("doc", "file_name")


def load_saved_query_words(spark: SparkSession, data_dir: str) -> MaterializedTable:
    return tokenize_queries(read_table(spark, data_dir, "saved_queries"))


def read_wiki_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "wiki_dump")


def wiki_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_pages(read_wiki_lines(spark, data_dir))


def load_wiki_graph(spark: SparkSession, data_dir: str) -> LinkGraph:
    return LinkGraph.from_pages(wiki_pages(spark, data_dir))


def load_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_cases(read_table(spark, data_dir, "applications"))


def load_split_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_test_split(load_cases(spark, data_dir), "case_id")


def compute_training_counts(spark: SparkSession, data_dir: str) -> MaterializedTable:
    return count_training_cells(count_cells(load_split_cases(spark, data_dir), "side"))
