"""Tokenization and per-document term counts."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    coalesce,
    col,
    count,
    desc,
    explode,
    get,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from ranksmith.functions.text import cased_terms, log_term_frequency, tokenize_lowercase
from ranksmith.operators.common.columns import with_columns_evaluated_once
from ranksmith.operators.common.joins import lookup_join
from ranksmith.runtime.limits import COUNTING_BYTES, get_input_file_bytes
from ranksmith.runtime.scratch import MaterializedTable, measure

# Sentinel term that represents the document itself. Real terms are never empty, so it cannot collide.
DOC_MARKER = ""

# A corpus or document is only worth splitting once it exceeds this multiple of the per-task text size.
_LARGE_TASK_FACTOR = 4
# Any document outside the 1,000 longest contains less than 0.1% of the text, which bounds the remaining skew.
_MAX_LONG_DOCS = 1000


def tokenize(docs: DataFrame, lowercase: bool = True) -> DataFrame:
    """Explode ``text`` into one row per token, with ``pos`` (zero-based within the input row) and ``term``."""
    passthrough_cols = [column for column in docs.columns if column != "text"]
    tokens = docs.select(
        *passthrough_cols, posexplode(cased_terms("text")).alias("pos", "term")
    )
    return tokens.withColumn("term", lower("term")) if lowercase else tokens


def count_doc_terms(docs: DataFrame, lowercase: bool = True) -> DataFrame:
    """Return ``(term, doc, n)``, the number of occurrences of each term in each document."""
    return _count_tokens_partitioned(
        docs.select("doc", "text"),
        lambda df: tokenize(df, lowercase).select("term", "doc"),
    )


def marked_word_count(
    docs: DataFrame, wanted: MaterializedTable | None = None
) -> DataFrame:
    """Like :func:`count_doc_terms`, adding a ``DOC_MARKER`` row for every document, including empty ones.

    The marker's document frequency equals the corpus size, which avoids a separate counting pass.
    Any other columns of ``docs`` are preserved and must have one value per document.

    If ``wanted`` is given, only the values of its ``term`` column are counted. When it is small enough
    to broadcast, tokens are filtered map-side so that no other term is shuffled.
    """
    passthrough_cols = [column for column in docs.columns if column != "text"]
    terms = array_prepend(cased_terms(coalesce("text", lit(""))), DOC_MARKER)

    def explode_tokens(df: DataFrame) -> DataFrame:
        return df.select(explode(terms).alias("term"), *passthrough_cols).withColumn(
            "term", lower("term")
        )

    if wanted is None:
        return _count_tokens_partitioned(docs, explode_tokens)
    marker_df = docs.sparkSession.range(1, numPartitions=1).select(lit(DOC_MARKER))
    allowed_terms = wanted.like(wanted.frame.select("term").union(marker_df))
    if allowed_terms.fits_broadcast:
        return _count_tokens(
            lookup_join(explode_tokens(docs), allowed_terms, "term", "left_semi")
        )
    return lookup_join(
        measure(_count_tokens_partitioned(docs, explode_tokens)),
        allowed_terms,
        "term",
        "left_semi",
    )


def count_marked_terms_by_row(docs: DataFrame) -> DataFrame:
    """Compute :func:`marked_word_count` without a shuffle. Requires exactly one row per document.

    Each row's terms are sorted and run-length encoded, so a count is the distance between two run boundaries.
    """
    sorted_terms = sort_array(
        array_append(tokenize_lowercase(coalesce("text", lit(""))), DOC_MARKER)
    )
    indices = sequence(lit(0), size("terms"))
    run_boundaries = F.filter(
        indices, lambda idx: ~get("terms", idx - 1).eqNullSafe(get("terms", idx))
    )
    start = col("start")
    end = col("changes")[col("run") + 1]
    return (
        with_columns_evaluated_once(
            with_columns_evaluated_once(docs, terms=sorted_terms),
            changes=run_boundaries,
        )
        .select("doc", "terms", "changes", posexplode("changes").alias("run", "start"))
        .filter(start < size("terms"))
        .select(
            col("terms")[start].alias("term"),
            "doc",
            (end - start).cast("long").alias("n"),
        )
    )


def compute_term_frequency(docs: DataFrame) -> DataFrame:
    """Return ``(term, doc, tf)`` with ``tf = 1 + log10(n)`` and no length normalisation."""
    return count_doc_terms(docs).select(
        "term", "doc", log_term_frequency("n").alias("tf")
    )


def count_documents(docs: DataFrame) -> int:
    """Count distinct documents, including empty ones. Only the key column is read."""
    return docs.select("doc").distinct().count()


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return ``(doc, n_lines, n_chars)`` for a corpus with one row per line."""
    return docs.groupBy("doc").agg(
        count("text").alias("n_lines"),
        coalesce(F.sum(length("text")), lit(0)).alias("n_chars"),
    )


def _count_tokens_partitioned(
    docs: DataFrame, tokenizer: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Count the tokens of ``docs``, scaling the task count with the corpus to bound per-task memory.

    Counts are many times larger than their source text, so a large corpus is repartitioned by document
    first and its counts need no shuffle. Long documents are counted per input split and then summed.
    """
    spark = docs.sparkSession
    bytes_per_task = COUNTING_BYTES.of(spark)
    num_tasks = math.ceil(get_input_file_bytes(docs) / bytes_per_task)
    if (
        num_tasks <= max(_LARGE_TASK_FACTOR, spark.sparkContext.defaultParallelism)
        or docs.isStreaming
    ):
        return _count_tokens(tokenizer(docs))
    key_cols = [column for column in docs.columns if column != "text"]
    doc_sizes = docs.groupBy(xxhash64(*key_cols).alias("key")).agg(
        F.sum(octet_length("text")).alias("size")
    )
    long_docs = (
        doc_sizes.filter(col("size") > _LARGE_TASK_FACTOR * bytes_per_task)
        .orderBy(desc("size"), "key")
        .take(_MAX_LONG_DOCS)
    )
    is_long = xxhash64(*key_cols).isin([row.key for row in long_docs])
    repartitioned_docs = docs.filter(~is_long).repartition(num_tasks, *key_cols)
    return _count_tokens(tokenizer(docs.filter(is_long))).union(
        _count_tokens(tokenizer(repartitioned_docs))
    )


def _count_tokens(tokens: DataFrame) -> DataFrame:
    return tokens.groupBy(*tokens.columns).agg(count("*").alias("n"))
