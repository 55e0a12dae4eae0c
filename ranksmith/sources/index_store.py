"""Parquet storage for the TF-IDF index, optimized for term lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ranksmith.runtime.scratch import MaterializedTable
from ranksmith.sources.output_folder import publish_table

# Search words are pushed down to the Parquet scan as a filter only within these limits.
_MAX_PUSHDOWN_WORDS = 256
_MAX_PUSHDOWN_BYTES = 64 * 1024


def save_index(index_df: DataFrame, path: str, replace: bool = False) -> None:
    """Write ``(term, doc, tfidf)`` sorted by term. A high-frequency term may span several files."""
    publish_table(index_df.orderBy("term", "doc"), path, replace)


def load_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def push_down_word_filter(
    index_df: DataFrame, words: MaterializedTable, key: str = "term"
) -> DataFrame:
    """Filter a table sorted by ``key`` to ``words``, so the scan can skip non-matching row groups.

    If ``words`` exceeds the pushdown limits, return the table unfiltered, as most row groups would be read anyway.
    """
    if words.rows > _MAX_PUSHDOWN_WORDS or words.size > _MAX_PUSHDOWN_BYTES:
        return index_df
    terms = sorted({row[key] for row in words.frame.select(key).collect()})
    # An IN list of more than ten values is pushed to Parquet only as a min/max range, so use batches of ten.
    predicate = lit(False)
    for start in range(0, len(terms), 10):
        predicate |= col(key).isin(terms[start : start + 10])
    return index_df.filter(predicate)
