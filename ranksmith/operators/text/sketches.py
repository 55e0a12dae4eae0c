"""Single-pass approximate corpus statistics. Only fixed-size sketches are shuffled, never the vocabulary."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    lower,
    posexplode_outer,
    when,
    xxhash64,
)

from ranksmith.functions.text import cased_terms
from ranksmith.operators.text.terms import tokenize

# 2**14 registers give a standard error of about 0.8%.
_HLL_PRECISION = 14


def estimate_index_size(docs: DataFrame) -> DataFrame:
    """Return one row with the exact ``n_tokens`` and HyperLogLog estimates of ``n_docs``, ``n_terms`` and ``n_postings``."""

    def estimate_distinct(hash_col: Column) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(hash_col, _HLL_PRECISION))

    # The outer explode keeps a row, with a null term, for text without terms.
    tokens = docs.select(
        "doc", posexplode_outer(cased_terms("text")).alias("pos", "term")
    )
    has_term = col("term").isNotNull()
    hashes = tokens.select(
        when(~has_term | (col("pos") == 0), xxhash64("doc")).alias("doc"),
        when(has_term, xxhash64(lower("term"))).alias("term"),
        when(has_term, xxhash64(lower("term"), "doc")).alias("posting"),
    )
    return hashes.agg(
        count("term").alias("n_tokens"),
        estimate_distinct(col("doc")).alias("n_docs"),
        estimate_distinct(col("term")).alias("n_terms"),
        estimate_distinct(col("posting")).alias("n_postings"),
    )


def find_frequent_terms(docs: DataFrame, min_fraction: float = 0.001) -> DataFrame:
    """Return ``(term, n, n_tokens)`` for every term that makes up at least ``min_fraction`` of all tokens.

    The sketch is sized so that the error in ``n`` is below ``min_fraction * n_tokens / 4``. Filtering at
    three quarters of ``min_fraction`` therefore misses no such term and returns none below half of it.
    """
    max_items_tracked = math.ceil(12 / min_fraction)
    k = math.ceil(2 / min_fraction)
    heavy_hitters = call_function(
        "approx_top_k", col("term"), lit(k), lit(max_items_tracked)
    )
    return (
        tokenize(docs)
        .agg(heavy_hitters.alias("heaviest"), count("*").alias("n_tokens"))
        .select(inline("heaviest").alias("term", "n"), "n_tokens")
        .filter(col("n") >= 0.75 * min_fraction * col("n_tokens"))
    )
