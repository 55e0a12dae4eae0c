"""Tests for word counts on a corpus that is too large for one task per core."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from ranksmith.operators.text.terms import (
    DOC_MARKER,
    count_doc_terms,
    marked_word_count,
)
from ranksmith.runtime.session import session_settings
from tests.support import assert_same_rows, frame


def write_lines_table(spark, path, lines):
    """Write the lines to Parquet and return the file-backed DataFrame and its size on disk in bytes."""
    frame(spark, "doc string, text string", lines).coalesce(1).write.parquet(
        str(path), compression="none"
    )
    return spark.read.parquet(str(path)), sum(
        file.stat().st_size for file in path.glob("*.parquet")
    )


@pytest.mark.parametrize(
    "count", [lambda docs: count_doc_terms(docs, lowercase=False), marked_word_count]
)
def test_partition_size_stays_bounded_as_corpus_grows(spark, tmp_path, count):
    n_tasks = spark.sparkContext.defaultParallelism + 4
    bytes_per_task = None
    max_partition_rows = []
    for n_docs in (100 * n_tasks, 400 * n_tasks):
        lines = [
            (str(doc), " ".join(f"W{doc + word:06}" for word in range(10)))
            for doc in range(n_docs)
        ]
        docs, size_bytes = write_lines_table(spark, tmp_path / str(n_docs), lines)
        bytes_per_task = bytes_per_task or size_bytes // n_tasks
        with session_settings(spark, {"spark.ranksmith.countingBytes": bytes_per_task}):
            max_partition_rows.append(
                count(docs)
                .groupBy(spark_partition_id())
                .count()
                .agg(F.max("count"))
                .first()[0]
            )
    assert max_partition_rows[1] < 1.5 * max_partition_rows[0]


def test_partitioned_counts_are_exact_for_long_short_and_empty_documents(
    spark, tmp_path
):
    lines = [
        (doc, f"River river w{line % 70}")
        for line in range(2000)
        for doc in ("long", f"short-{line % 900}")
    ]
    lines += [("empty", None), ("blank", ""), ("long", None), (None, "no name")]
    docs, size_bytes = write_lines_table(spark, tmp_path / "lines", lines)
    cased_counts = Counter(
        (term, doc) for doc, text in lines for term in (text or "").split()
    )
    marked_counts = Counter(
        (term.lower(), doc) for term, doc in cased_counts.elements()
    ) + Counter((DOC_MARKER, doc) for doc, _ in lines)
    bytes_per_task = size_bytes // (spark.sparkContext.defaultParallelism + 4)
    with session_settings(spark, {"spark.ranksmith.countingBytes": bytes_per_task}):
        assert_same_rows(
            count_doc_terms(docs, lowercase=False),
            [(*key, n) for key, n in cased_counts.items()],
        )
        assert_same_rows(
            marked_word_count(docs), [(*key, n) for key, n in marked_counts.items()]
        )
