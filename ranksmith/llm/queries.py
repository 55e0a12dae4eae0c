"""Queries that run the corpus operators with production settings on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    crc32,
    length,
    lit,
    xxhash64,
)

from ranksmith.llm.decontamination import find_contamination, flag_contaminated
from ranksmith.llm.expressions import null_to_empty
from ranksmith.llm.frames import store
from ranksmith.llm.html_extraction import extract_main_text
from ranksmith.llm.line_dedup import delete_repeated_runs
from ranksmith.llm.near_dedup import near_duplicate_groups
from ranksmith.llm.packing import pack_sequences
from ranksmith.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from ranksmith.llm.quality_rules import BASE_RULES, apply_rules
from ranksmith.llm.sharding import assign_shards, build_group_edges
from ranksmith.llm.sketches import BottomK
from ranksmith.llm.tables import read_table
from ranksmith.llm.tokens import token_count
from ranksmith.llm.url_filter import UrlRule, filter_urls, extract_page_links
from ranksmith.llm.warc import read_warc, write_warc
from ranksmith.runtime.scratch import new_scratch_path

URL_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
NEAR_DEDUP_METHOD = BottomK(similarity=0.85)
NUM_SHARDS = 8


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the quality rules."""
    rule_results = apply_rules(read_table(spark, data_dir, "documents"))
    base_failed = arrays_overlap(
        "failed_rules", lit([rule.name for rule in BASE_RULES])
    ).alias("base_failed")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return rule_results.select("doc_id", *count_cols, base_failed, "kept", failed_rules)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, based on the URL rules or its host's links."""
    pages = read_table(spark, data_dir, "pages")
    return classify_pages(pages, extract_page_links(pages))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that occur earlier in the corpus."""
    return delete_repeated_runs(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of eight shards balanced by bytes, co-locating identical texts."""
    content = null_to_empty("text").cast("binary")
    doc_stats = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        xxhash64(content).alias("content"),
    )
    docs = store(doc_stats).frame
    assignments = assign_shards(
        docs.drop("content"), build_group_edges(docs, "content"), NUM_SHARDS
    )
    law_col = lit("bytes").alias("law")
    grown_shard_col = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", law_col, "shard", "slot", grown_shard_col
    )


def contamination_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, and where."""
    docs = read_table(spark, data_dir, "documents")
    return flag_contaminated(
        docs, find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the group's representative."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), NEAR_DEDUP_METHOD
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier and score every document. A third of the documents are held out of training."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(
        docs, train_on_quality_labels(docs, read_table(spark, data_dir, "labels"))
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences, with no repeated source or text within a sequence."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read back and return the verified records."""
    archive_dir = new_scratch_path(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    records = read_warc(spark, archive_dir, strict=True).filter(
        col("record_type").isin("response", "revisit")
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def classify_pages(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Classify ``pages`` using ``URL_RULES``, falling back to ``links`` when no rule matches."""
    return filter_urls(pages.select("page_id", "url"), links, URL_RULES).drop("url")


def train_on_quality_labels(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a model on the ``quality`` labels that are not held out."""
    return fit_quality_model(
        docs,
        labels.filter(~_is_held_out()).select("doc_id", col("quality").alias("label")),
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences, reserving one end-of-text token each. Identical texts form a cluster."""
    n_tokens = (token_count("text") + 1).alias("n_tokens")
    cluster = xxhash64(null_to_empty("text")).alias("cluster")
    return pack_sequences(docs.select("doc_id", "source", n_tokens, cluster))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1
