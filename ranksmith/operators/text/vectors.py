"""Documents as sparse, L2-normalised TF-IDF vectors."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from ranksmith.operators.common.joins import join_group_aggregates
from ranksmith.operators.common.keys import SurrogateKeys
from ranksmith.operators.text.terms import DOC_MARKER, marked_word_count
from ranksmith.operators.text.tfidf import compute_document_norms, build_postings
from ranksmith.runtime.scratch import MaterializedTable, measure


@dataclass(frozen=True)
class DocumentVectors:
    """Vectors in coordinate (COO) format, one row per entry, so no document has to fit in a single row or task."""

    entries: MaterializedTable
    """``(doc, term, weight)``, with surrogate keys for documents and terms. Recomputed from the counts on each use."""

    counts: MaterializedTable
    """Materialized ``(doc, term, n)`` counts for the same entries."""

    tfidf: Column
    """The weight expression over ``n`` and ``df``, before normalisation by the document's ``length``."""

    docs: SurrogateKeys
    """The documents that have terms, with their L2 norm in ``length`` and their distinct term count in ``size``."""

    terms: SurrogateKeys
    """The vocabulary, with each term's ``df``."""

    n_docs: int

    @classmethod
    def of(cls, corpus: DataFrame) -> DocumentVectors:
        marked_counts = measure(marked_word_count(corpus))
        postings, vocabulary = build_postings(marked_counts)
        term_keys = SurrogateKeys.assign(vocabulary.terms.frame, "term")
        index = postings.select(
            "doc",
            term_keys.of("term").alias("term"),
            vocabulary.weight().alias("tfidf"),
        )
        doc_keys = SurrogateKeys.assign(compute_document_norms(index), "doc")
        entries = join_group_aggregates(
            index.withColumnRenamed("doc", "name"), doc_keys.table, "name", "size"
        ).select("doc", "term", (col("tfidf") / col("length")).alias("weight"))
        counts = marked_counts.frame.filter(
            (col("term") != DOC_MARKER) & col("doc").isNotNull()
        ).select(
            doc_keys.of("doc").alias("doc"), term_keys.of("term").alias("term"), "n"
        )
        return cls(
            marked_counts.like(entries),
            marked_counts.like(counts),
            vocabulary.weight(),
            doc_keys,
            term_keys,
            vocabulary.n_docs,
        )
