"""Exact phrase search, including matches that span line breaks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    least,
    lit,
    posexplode,
    shiftright,
    size,
    when,
)

from ranksmith.functions.text import tokenize_lowercase
from ranksmith.operators.common.columns import with_columns_evaluated_once
from ranksmith.operators.common.joins import lookup_join
from ranksmith.operators.common.ordering import with_exclusive_running_total
from ranksmith.operators.text.terms import DOC_MARKER
from ranksmith.runtime.scratch import checkpoint, measure

# Each task sums term offsets over at most 2**16 consecutive line numbers.
_LINE_BLOCK_BITS = 16


def find_phrase_matches(lines_df: DataFrame, queries_df: DataFrame) -> DataFrame:
    """Search ``(doc, line_no, text)`` lines for phrases and return ``(query_id, doc, n_matches, first_line_no)``.

    Queries are tokenised the same way as documents, and overlapping matches are counted separately.
    Documents are never reassembled: each line emits its own partial matches. A phrase spanning multiple
    lines matches when the partial matches with the same start offset in the document cover its full length.
    """
    partial_matches_df = checkpoint(_find_partial_matches(lines_df, queries_df))
    is_full_match = col("covered") == col("length")
    line_term_count = when(col("ends_line"), col("shift"))
    line_block = shiftright("line_no", _LINE_BLOCK_BITS)
    merged_df = (
        with_exclusive_running_total(
            partial_matches_df.filter(~is_full_match),
            "line_offset",
            line_term_count,
            ["doc"],
            ["line_no", "ends_line"],
            line_block,
        )
        .filter(~col("ends_line"))
        .groupBy("query_id", "doc", "length", col("line_offset") + col("shift"))
        .agg(F.sum("covered").alias("covered"), F.min("line_no").alias("line_no"))
    )
    single_line_df, multi_line_df = (
        df.filter(is_full_match).select("query_id", "doc", "line_no")
        for df in (partial_matches_df, merged_df)
    )
    return (
        single_line_df.union(multi_line_df)
        .groupBy("query_id", "doc")
        .agg(count("*").alias("n_matches"), F.min("line_no").alias("first_line_no"))
    )


def _find_partial_matches(lines_df: DataFrame, queries_df: DataFrame) -> DataFrame:
    """Return every alignment of a phrase with a line in which all overlapping terms match.

    ``shift`` is the phrase's start position in the line, and is negative if it starts on an earlier
    line. ``covered`` is the number of phrase terms on this line. Each line also emits a sentinel row,
    flagged ``ends_line``, that starts just after the last term, so its ``shift`` is the line's term count.
    """
    sentinel_df = queries_df.sparkSession.range(1, numPartitions=1).select(
        array(lit(DOC_MARKER)).alias("phrase")
    )
    phrases_df = queries_df.select(
        "query_id", tokenize_lowercase("query_text").alias("phrase")
    )
    suffixes = measure(
        phrases_df.unionByName(sentinel_df, allowMissingColumns=True)
        .select(
            "*",
            size("phrase").alias("length"),
            posexplode("phrase").alias("slot", "term"),
        )
        .select(
            "query_id",
            "slot",
            "term",
            "length",
            F.slice("phrase", col("slot") + 1, "length").alias("suffix"),
        ),
        longest=F.max("length"),
    )
    lookahead = F.slice("terms", col("pos") + 1, suffixes.totals["longest"])
    tokens_df = (
        with_columns_evaluated_once(lines_df, terms=tokenize_lowercase("text"))
        .select(
            "doc",
            "line_no",
            "terms",
            posexplode(array_append("terms", DOC_MARKER)).alias("pos", "term"),
        )
        .select("doc", "line_no", "pos", "term", lookahead.alias("ahead"))
    )
    overlap_length = least(size("ahead"), size("suffix"))
    is_overlap_start = (col("slot") == 0) | (col("pos") == 0)
    return (
        lookup_join(tokens_df, suffixes, "term")
        .filter(
            is_overlap_start
            & (
                F.slice("ahead", 1, overlap_length)
                == F.slice("suffix", 1, overlap_length)
            )
        )
        .select(
            "query_id",
            "doc",
            "line_no",
            "length",
            (col("term") == DOC_MARKER).alias("ends_line"),
            (col("pos") - col("slot")).alias("shift"),
            overlap_length.alias("covered"),
        )
    )
