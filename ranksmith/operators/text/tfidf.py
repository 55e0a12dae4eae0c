"""TF-IDF weights.

A term that occurs ``n`` times in a document and in ``df`` of ``N`` documents has the weight
``(1 + log10(n)) * log10(1 + floor(N / df))``. The ``"exact"`` form omits the floor.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sqrt, when

from ranksmith.functions.text import IdfForm, inverse_frequency, log_term_frequency
from ranksmith.operators.common.joins import join_group_aggregates
from ranksmith.operators.text.terms import DOC_MARKER, marked_word_count
from ranksmith.runtime.scratch import MaterializedTable, measure


def compute_document_frequency(counts: DataFrame) -> DataFrame:
    """Return ``(term, df)`` from a table with one row per term and document."""
    return counts.groupBy("term").agg(count("*").alias("df"))


@dataclass(frozen=True)
class Vocabulary:
    terms: MaterializedTable
    """Document frequencies as ``(term, df)``."""

    n_docs: int

    @classmethod
    def of(cls, marked_counts: DataFrame) -> Vocabulary:
        """Build the vocabulary from the output of :func:`marked_word_count`."""
        is_marker = col("term") == DOC_MARKER
        doc_freqs = measure(
            compute_document_frequency(marked_counts),
            n_docs=F.max(when(is_marker, col("df"))),
        )
        return cls(
            doc_freqs.like(doc_freqs.frame.filter(~is_marker)),
            doc_freqs.totals["n_docs"] or 0,
        )

    def attach(self, counts: DataFrame | MaterializedTable) -> DataFrame:
        """Join ``df`` onto the counts that the vocabulary was built from, dropping the marker rows."""
        return join_group_aggregates(counts, self.terms, "term", "df")

    def weight(self, idf: IdfForm = "floor") -> Column:
        """Return the TF-IDF weight expression over the columns ``n`` and ``df``."""
        return log_term_frequency("n") * inverse_frequency(self.n_docs, "df", idf)


def compute_idf(docs: DataFrame) -> DataFrame:
    """Return ``(term, df, n_docs, idf, idf_exact)`` for every term in the vocabulary."""
    vocabulary = Vocabulary.of(marked_word_count(docs))
    return vocabulary.terms.frame.select(
        "term",
        "df",
        lit(vocabulary.n_docs).cast("long").alias("n_docs"),
        inverse_frequency(vocabulary.n_docs, "df").alias("idf"),
        inverse_frequency(vocabulary.n_docs, "df", "exact").alias("idf_exact"),
    )


def build_postings(
    marked_counts: DataFrame | MaterializedTable,
) -> tuple[DataFrame, Vocabulary]:
    """Return ``(term, doc, n, df)`` and the vocabulary. The counts are materialized so the text is tokenized only once."""
    counts = (
        marked_counts
        if isinstance(marked_counts, MaterializedTable)
        else measure(marked_counts)
    )
    vocabulary = Vocabulary.of(counts.frame)
    return vocabulary.attach(counts), vocabulary


def tfidf(
    docs: DataFrame, idf: IdfForm = "floor", wanted: MaterializedTable | None = None
) -> DataFrame:
    """Build the inverted index ``(term, doc, tfidf)``, optionally restricted to the ``term`` values of ``wanted``."""
    postings, vocabulary = build_postings(marked_word_count(docs, wanted))
    return postings.select("term", "doc", vocabulary.weight(idf).alias("tfidf"))


def compute_document_norms(index: DataFrame) -> DataFrame:
    """Return ``(doc, length, size)``: the L2 norm of each document's weights and its distinct term count."""
    l2_norm = sqrt(F.sum(col("tfidf") * col("tfidf")))
    return index.groupBy("doc").agg(l2_norm.alias("length"), count("*").alias("size"))
