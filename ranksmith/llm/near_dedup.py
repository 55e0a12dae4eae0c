"""Cluster near-duplicate documents using bottom-k sketches of their word shingles.

A sketch holds a document's ``k`` smallest shingle hashes. Documents that share a sketch value appear
in the same posting list of an inverted index. Their similarity is estimated from the sketch of their
union, then verified on the full shingle sets. Four optimizations avoid an all-pairs comparison:

- Documents with identical shingle sets are collapsed into one node.
- Prefix filtering indexes a node only under its rarest values, just enough to share a posting list
  with any match. Lists for boilerplate phrases therefore hold only documents that are mostly boilerplate.
- Each posting list is first compared only with its most typical member, which connects most of the list.
- Only members still outside a list's largest connected component are then compared with the rest.

Comparisons run inside tasks, between a block of nodes and the probe nodes sent to that block. A task
emits only the edges that merge two components.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    first,
    flatten,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    max_by,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ranksmith.llm.expressions import total
from ranksmith.llm.frames import document_key, store, exclude_documents
from ranksmith.llm.sketches import SKETCH_SCHEMA, BottomK
from ranksmith.operators.common.connectivity import find_component_roots
from ranksmith.operators.common.joins import join_group_aggregates, lookup_join
from ranksmith.runtime.scratch import MaterializedTable, clears_checkpoints

# Target maximum number of nodes and shingles per block.
_BLOCK_NODES = 128
_BLOCK_SHINGLES = 2**20


@clears_checkpoints
def near_duplicate_groups(docs: DataFrame, method: BottomK = BottomK()) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Two documents are linked if the Jaccard similarity of their shingle sets meets the threshold of
    ``method``. Each connected component is labelled with its smallest document id, and that document
    is marked as ``kept``.

    Text that is null or has no words produces no shingles and no links. Duplicate rows get the same
    result. A document with a null id is kept only if its component has no non-null id. Other columns
    are ignored.
    """
    return _cluster_documents(docs, method).select(
        col("doc.id").alias("doc_id"), "n_shingles", "component_id", "kept"
    )


@clears_checkpoints
def drop_near_duplicates(docs: DataFrame, method: BottomK = BottomK()) -> DataFrame:
    """Return the rows of ``docs`` that :func:`near_duplicate_groups` marks as ``kept``, preserving all columns."""
    return exclude_documents(
        docs, _cluster_documents(docs, method).filter(~col("kept"))
    )


def _cluster_documents(docs: DataFrame, method: BottomK) -> DataFrame:
    texts = docs.select(document_key(), col("text").cast("string"))
    sketches = store(
        texts.mapInArrow(
            method.sketch_batches, f"doc {dict(texts.dtypes)['doc']}, {SKETCH_SCHEMA}"
        )
    )
    by_digest = sketches.frame.filter(col("n_shingles") > 0).groupBy(
        "digest", "n_shingles"
    )
    distinct_sets = by_digest.agg(
        F.min("doc").alias("doc"),
        F.min("doc.id").alias("first_id"),
        first("sketch").alias("sketch"),
    )
    nodes = store(distinct_sets.withColumn("node", monotonically_increasing_id()))

    candidates = store(_find_candidates(nodes, method))
    candidate_docs = store(
        nodes.frame.select("node", "doc").join(candidates.frame, "node", "left_semi")
    )
    node_texts = store(
        lookup_join(sketches.like(texts), candidate_docs, "doc")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    postings = store(
        candidates.frame.select(
            "node", "block", "typicality", explode("lists").alias("value")
        )
    )

    pivots = store(
        postings.frame.groupBy("value").agg(
            max_by("node", "typicality").alias("centre")
        )
    )
    with_pivots = lookup_join(postings, pivots, "value").withColumn(
        "is_probe", col("node") == col("centre")
    )
    pivot_edges = _compare(with_pivots, node_texts.view(_init_components), method)
    roots = find_component_roots(pivot_edges)
    remaining_edges = _compare(
        _find_unresolved_lists(_with_component(postings, roots)),
        _with_component(node_texts, roots),
        method,
    )
    roots = find_component_roots(store(pivot_edges.frame.union(remaining_edges.frame)))

    labelled_nodes = _with_component(
        nodes.view(lambda rows: rows.select("node", "digest", "first_id")), roots
    )
    component_ids = store(
        labelled_nodes.frame.groupBy("component").agg(
            F.min("first_id").alias("component_id")
        )
    )
    digest_components = store(
        lookup_join(labelled_nodes, component_ids, "component").select(
            "digest", "component_id"
        )
    )
    labelled_docs = lookup_join(
        sketches.view(lambda rows: rows.drop("sketch")),
        digest_components,
        "digest",
        "left",
    )
    component_id = coalesce("component_id", "doc.id")
    return labelled_docs.withColumns(
        {"component_id": component_id, "kept": component_id.eqNullSafe(col("doc.id"))}
    )


def _find_candidates(nodes: MaterializedTable, method: BottomK) -> DataFrame:
    """Return ``(node, lists, block, typicality)`` for nodes that share enough sketch values to have a possible match.

    This is a prefix filter. A matching sketch lacks at most ``max_misses`` of a node's values, so the
    rarest value they share is among the ``max_misses + 1`` rarest of each. Values unique to a node
    count towards that prefix.
    """
    postings = nodes.frame.select(
        "node", "n_shingles", explode("sketch").alias("value")
    )
    list_lengths = postings.groupBy("value").agg(count("*").alias("length"))
    shared_postings = join_group_aggregates(
        postings, store(list_lengths.filter(col("length") > 1)), "value", "length"
    )
    rarest_first = sort_array(collect_list(struct("length", "value"))).alias("shared")

    shared_values = col("shared")
    n_shingles = col("n_shingles")
    max_differing = floor(
        n_shingles
        * (method.ratio.denominator - method.ratio.numerator)
        / method.ratio.numerator
    )
    max_misses = least(max_differing, lit(method.most_misses))
    prefix_length = (
        max_misses + 1 - (least(n_shingles, lit(method.size)) - size(shared_values))
    )
    return (
        shared_postings.groupBy("node", "n_shingles")
        .agg(rarest_first)
        .filter(prefix_length > 0)
        .select(
            "node",
            F.slice(shared_values["value"], 1, prefix_length.cast("int")).alias(
                "lists"
            ),
            _assign_block(element_at(shared_values, -1)).alias("block"),
            total(shared_values, lambda entry: log(entry["length"]), "double").alias(
                "typicality"
            ),
        )
    )


def _assign_block(most_frequent: Column) -> Column:
    """Assign a node to a block by its most frequent sketch value, salting the key to split oversized blocks.

    Near duplicates usually have the same most frequent value, so they tend to share a block.
    """
    load_factor = most_frequent["length"] * greatest(
        col("n_shingles") / _BLOCK_SHINGLES, lit(1 / _BLOCK_NODES)
    )
    n_salts = F.pow(2, greatest(ceil(log2(load_factor)), lit(0))).cast("long")
    block_key = xxhash64(most_frequent["value"], pmod(xxhash64("node"), n_salts))
    return struct(n_salts.alias("salts"), block_key.alias("name"))


def _compare(
    postings: DataFrame, node_texts: MaterializedTable, method: BottomK
) -> MaterializedTable:
    """Compare each ``is_probe`` node with its whole posting list and return ``(src, dst)`` edges between components."""
    stored_postings = store(postings.select("value", "node", "block", "is_probe")).frame
    probe_groups = store(_group_probes_by_block(stored_postings)).frame
    probes = probe_groups.select(
        "block", "lot", explode("party").alias("node"), lit(True).alias("visits")
    )
    block_nodes = (
        probe_groups.select("block", "lot")
        .distinct()
        .join(stored_postings.select("block", "node").distinct(), "block")
    )
    role_flags = [
        bool_or("visits").alias("visits"),
        bool_and("visits").alias("is_guest"),
    ]
    assignments = probes.union(block_nodes.withColumn("visits", lit(False)))
    assignments = store(
        assignments.groupBy(xxhash64("block", "lot").alias("meeting"), "node").agg(
            *role_flags
        )
    )
    partitioned = (
        lookup_join(assignments, node_texts, "node")
        .repartition("meeting")
        .sortWithinPartitions("meeting", "is_guest")
    )
    return store(partitioned.mapInArrow(method.link_batches, "src long, dst long"))


def _group_probes_by_block(postings: DataFrame) -> DataFrame:
    """Return ``(block, lot, party)``, where ``party`` holds the probes sent to ``block`` from one source block.

    The source may be the block itself. If two blocks contain only probes for a posting list, probes are
    sent only from the lower block key to the higher. To limit skew, a large probe group gets its own
    sub-partition (``lot``), so that no single task receives all of a block's probes.
    """
    probes = collect_list(when(col("is_probe"), col("node"))).alias("probes")
    list_blocks = store(
        postings.groupBy("value", "block").agg(
            probes, bool_and("is_probe").alias("all_probe")
        )
    )
    source_blocks = list_blocks.frame.filter(size("probes") > 0).toDF(
        "value", "origin", "probes", "all_visit"
    )
    needs_comparison = ~col("all_probe") | (
        col("all_visit") & (col("origin") <= col("block"))
    )
    block_pairs = lookup_join(
        list_blocks.view(lambda rows: rows.drop("probes")),
        list_blocks.like(source_blocks),
        "value",
    ).filter(needs_comparison)
    probe_groups = block_pairs.groupBy("block", "origin").agg(
        array_distinct(flatten(collect_list("probes"))).alias("party")
    )
    is_large = (size("party") >= _BLOCK_NODES // 4) & (col("origin") != col("block"))
    return probe_groups.select(
        "block", when(is_large, xxhash64("origin")).otherwise(0).alias("lot"), "party"
    )


def _find_unresolved_lists(postings: MaterializedTable) -> DataFrame:
    """Return the postings of lists that span multiple components, flagging those outside the largest as ``is_probe``."""
    component_sizes = postings.frame.groupBy("value", "component").count()
    largest_component = F.max(struct("count", "component"))["component"].alias(
        "largest"
    )
    unresolved_lists = (
        component_sizes.groupBy("value")
        .agg(largest_component, count("*").alias("parts"))
        .filter(col("parts") > 1)
    )
    return lookup_join(postings, store(unresolved_lists), "value").withColumn(
        "is_probe", col("component") != col("largest")
    )


def _init_components(rows: DataFrame) -> DataFrame:
    return rows.withColumn("component", col("node"))


def _with_component(
    rows: MaterializedTable, roots: MaterializedTable
) -> MaterializedTable:
    joined = lookup_join(rows, roots, "node", "left")
    return rows.like(
        joined.withColumn("component", coalesce("leader", "node")).drop("leader")
    )
