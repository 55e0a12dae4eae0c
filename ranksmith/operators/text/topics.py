"""Topic classification from term counts, using multinomial Naive Bayes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lit,
    log,
    log1p,
    struct,
)

from ranksmith.functions.numbers import round_for_sorting
from ranksmith.operators.common.joins import lookup_join
from ranksmith.operators.common.ordering import first_per_group
from ranksmith.operators.text.terms import DOC_MARKER, marked_word_count
from ranksmith.runtime.scratch import checkpoint, measure


def classify_topics(
    docs: DataFrame, labels: DataFrame, min_examples: int = 3
) -> DataFrame:
    """Train on ``labels`` ``(doc, topic)`` and return ``(doc, topic, log_score, is_example)`` for every document.

    A training example is a distinct labelled pair whose document exists. Terms that occur in fewer than
    ``min_examples`` examples are ignored. Priors and likelihoods use Laplace (add-one) smoothing, and
    ties go to the first topic by name.

    The model is sparse, so it supports any number of topics. Each score starts from a baseline that
    treats all of the document's terms as unseen, then adds a gain for each term seen with the topic.
    """
    counts = measure(marked_word_count(docs))
    doc_keys = counts.frame.filter(col("term") == DOC_MARKER).select("doc")
    examples = measure(
        labels.filter(col("topic").isNotNull())
        .distinct()
        .join(doc_keys, "doc", "left_semi")
    )
    by_term_topic = (
        lookup_join(counts, examples, "doc")
        .filter(col("term") != DOC_MARKER)
        .groupBy("term", "topic")
    )
    term_topic_counts = checkpoint(
        by_term_topic.agg(count("*").alias("n_examples"), F.sum("n").alias("uses"))
    )
    vocabulary = measure(
        term_topic_counts.groupBy("term")
        .agg(F.sum("n_examples").alias("m"))
        .filter(col("m") >= min_examples)
    )
    model = checkpoint(
        term_topic_counts.join(vocabulary.frame, "term", "left_semi").select(
            "term", "topic", "uses"
        )
    )
    token_totals = model.groupBy("topic").agg(F.sum("uses").alias("total"))
    topic_stats = measure(
        examples.frame.groupBy("topic")
        .count()
        .join(token_totals, "topic", "left")
        .fillna({"total": 0})
    )

    gain = F.sum(coalesce("n", lit(0)) * log1p("uses")).alias("gain")
    gains = (
        lookup_join(
            counts, model.unionByName(_build_fallback_rows(topic_stats.frame)), "term"
        )
        .groupBy("doc", "topic")
        .agg(gain)
    )
    doc_lengths = (
        lookup_join(counts, vocabulary, "term", "left_semi")
        .groupBy("doc")
        .agg(F.sum("n").alias("length"))
    )
    log_prior = log((col("count") + 1) / max(1, examples.rows + topic_stats.rows))
    log_normalizer = coalesce(
        col("length") * log(col("total") + vocabulary.rows), lit(0.0)
    )
    scores = (
        lookup_join(gains, topic_stats, "topic")
        .join(doc_lengths, "doc", "left")
        .select(
            "doc",
            "topic",
            (log_prior + col("gain") - log_normalizer).alias("log_score"),
        )
    )
    predictions = first_per_group(
        scores, ["doc"], [round_for_sorting("log_score", 6).desc(), "topic"]
    )
    training_docs = examples.frame.select(
        "doc", lit(True).alias("is_example")
    ).distinct()
    return predictions.join(training_docs, "doc", "left").withColumn(
        "is_example", col("is_example").isNotNull()
    )


def _build_fallback_rows(topic_stats: DataFrame) -> DataFrame:
    """Build ``DOC_MARKER`` model rows for the topics that can score highest without sharing a term with a document.

    Among topics with the same example count, the candidates are the one with the fewest tokens and,
    for documents with no in-vocabulary terms, the first by name.
    """
    candidates = array_distinct(
        array(F.min(struct("total", "topic"))["topic"], F.min("topic"))
    ).alias("topics")
    by_example_count = topic_stats.groupBy("count").agg(candidates)
    return by_example_count.select(
        lit(DOC_MARKER).alias("term"),
        explode("topics").alias("topic"),
        lit(0).alias("uses"),
    )
