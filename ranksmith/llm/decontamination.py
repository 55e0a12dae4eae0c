"""Detect benchmark items in documents using SimHash over sliding windows sized to the items.

Documents are windowed at a stride and items at every offset, so an embedded item always has a
document window aligned with one of its own. Fingerprints are split into four blocks. Two that
differ in at most ``radius`` bits differ in at most ``radius // 4`` bits in at least one block.
Every such variant is probed, so no fingerprint within the radius is missed. Each candidate is
then verified by its exact weighted Jaccard similarity to the whole item's shingles.

A few edits can push every window outside the radius, so each item's highest-weight shingles are also indexed
(prefix filtering). A passage with none of them cannot reach the similarity threshold, so no match is missed.

Both lookups run map-side in a single pass over the documents. Only candidates are materialized and shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched, combinations, zip_longest

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_position,
    arrays_zip,
    bit_count,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    explode,
    expr,
    floor,
    get,
    getbit,
    greatest,
    inline,
    least,
    lit,
    log1p,
    lower,
    min_by,
    pmod,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from ranksmith.llm.expressions import bind, null_to_empty, index_range, total
from ranksmith.llm.frames import document_key, store, exclude_documents
from ranksmith.operators.common.columns import with_columns_evaluated_once
from ranksmith.operators.common.joins import lookup_join
from ranksmith.runtime.scratch import MaterializedTable, clears_checkpoints

_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"

_NUM_BLOCKS = 4
_BLOCK_BITS = 16

# A window consists of up to six chunks of 2**level words each. The stride is one chunk.
_MAX_CHUNKS = 6
_MAX_LEVEL = 5

# Sentinel (level, chunks) for shingle entries, which are not windows and have no fingerprint.
_SHINGLE_SHAPE = (0, 0)

# Long documents are split into overlapping segments of about this many words.
_SEGMENT_WORDS = 2**14

# An item's windows are assigned to index partitions in batches of up to this size.
_WINDOW_BATCH_SIZE = 1024

# Tolerance for score bounds, because scores are rounded to nine decimal places.
_EPSILON = 1e-9


@clears_checkpoints
def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    similarity: float = 0.8,
    shingle_words: int = 5,
    radius: int = 7,
    index_rows: int = 1_000_000,
) -> DataFrame:
    """Return ``(doc, item_id, first_word, n_words, distance, similarity)`` for each passage matching a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. Text is tokenized into lowercase alphanumeric words, so
    matching ignores case, punctuation and line breaks. A passage spans ``n_words`` from the zero-based
    ``first_word`` and is as long as the item, unless truncated by a document boundary. It matches if the
    weighted Jaccard similarity of their shingles is at least ``similarity``. Shingles are IDF-weighted across
    items, so a common prompt alone does not match. ``distance`` is the Hamming distance between their closest
    windows, or null if it exceeds ``radius``. With ``similarity=0``, only the radius determines matches.

    The index is broadcast in partitions of about ``index_rows`` rows, each requiring one pass over the
    documents. The default fits about 25,000 items of 40 words. This setting does not affect the results.

    Texts that are null or have no words never match. A text shorter than a shingle counts as one shingle.
    Items with identical words each get a match, and duplicate rows add no matches. Other columns are ignored.
    """
    tokenized = benchmark.select("item_id", _hash_words("text").alias("words")).filter(
        size("words") > 0
    )
    keyed_items = tokenized.withColumn("item", xxhash64("words"))
    items = store(
        keyed_items.drop("item_id").dropDuplicates(["item"]),
        longest=F.max(size("words")),
    )
    shingles = _compute_shingle_weights(items, shingle_words, similarity)
    max_item_words = items.totals["longest"] or 0
    score = _weighted_jaccard(col("found"), items.rows, similarity)

    @clears_checkpoints
    def search_partition(index: MaterializedTable) -> DataFrame:
        hits = store(
            _find_candidate_regions(
                docs, index, max_item_words, shingle_words, radius, index_rows
            )
        )
        is_window_hit = col("distance").isNotNull()
        regions = hits.view(
            lambda df: df.filter(is_window_hit).union(
                df.filter(~is_window_hit).distinct()
            )
        )
        passages = _find_candidate_passages(
            lookup_join(regions, shingles, "item"), shingle_words
        )
        verified = with_columns_evaluated_once(passages, score=score).filter(
            col("score") >= similarity
        )
        return store(
            verified.select("doc", "item", "first_word", "n_words", "distance", "score")
        ).frame

    blocks = _build_item_windows(items.frame).withColumn(
        "block", explode(lit(list(range(_NUM_BLOCKS))))
    )
    entries = blocks.withColumn("key", _block_key()).drop("block")
    if similarity > 0:
        shingle_entries = _build_shingle_index(
            shingles.frame, shingle_words, similarity
        )
        entries = entries.unionByName(shingle_entries, allowMissingColumns=True)
    raw_matches = reduce(
        DataFrame.union, map(search_partition, _split_index(entries, index_rows))
    )
    by_passage = raw_matches.groupBy("doc", "item", "first_word", "n_words")
    matches = store(
        by_passage.agg(
            F.min("distance").alias("distance"), F.max("score").alias("similarity")
        )
    )
    matches_with_ids = lookup_join(
        matches, store(keyed_items.select("item", "item_id").distinct()), "item"
    )
    return matches_with_ids.select(
        "doc", "item_id", "first_word", "n_words", "distance", "similarity"
    )


def flag_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``(doc_id, contaminated, n_items, item_id, first_word, n_words, similarity)`` for every row of ``docs``.

    The last four columns describe the best match, with ties broken by earliest position. They are null if none exists.
    """
    match_cols = ["item_id", "first_word", "n_words", "similarity"]
    best_match = min_by(
        struct(*match_cols), struct(-col("similarity"), "first_word", "item_id")
    ).alias("best")
    per_document = matches.groupBy("doc").agg(
        size(collect_set(struct("item_id"))).alias("n_items"), best_match
    )
    return lookup_join(
        docs.select(document_key()), store(per_document), "doc", "left"
    ).select(
        col("doc.id").alias("doc_id"),
        col("best").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "best.*",
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that do not appear in ``matches``, preserving all columns."""
    return exclude_documents(docs, matches.select("doc").distinct())


def _split_index(entries: DataFrame, index_rows: int) -> Iterator[MaterializedTable]:
    """Yield ``entries`` in partitions of about ``index_rows`` rows, each with its ``window_keys`` count.

    If one is not enough, windows and shingles are partitioned separately, because a shingle-only pass is much cheaper.
    """
    index = store(entries, window_keys=F.count("fingerprint"))
    if index.rows <= index_rows:
        yield index
        return
    is_window = col("fingerprint").isNotNull()
    window_keys = index.totals["window_keys"]
    partition_hash = xxhash64(
        "item",
        when(is_window, floor(col("offset") / _WINDOW_BATCH_SIZE)).otherwise(
            col("key")
        ),
    )
    for type_filter, n_rows in (
        (is_window, window_keys),
        (~is_window, index.rows - window_keys),
    ):
        n_partitions = math.ceil(n_rows / index_rows)
        for partition_id in range(n_partitions):
            partition = index.frame.filter(
                type_filter & (pmod(partition_hash, lit(n_partitions)) == partition_id)
            )
            yield store(partition, window_keys=F.count("fingerprint"))


def _find_candidate_regions(
    docs: DataFrame,
    index: MaterializedTable,
    max_item_words: int,
    shingle_words: int,
    radius: int,
    index_rows: int,
) -> DataFrame:
    """Return ``(doc, item, n_words, earliest, latest, region, distance)`` around each ``index`` hit in ``docs``.

    Candidate passages start between word offsets ``earliest`` and ``latest``, and ``region`` covers all their words.
    A window hit gives one aligned passage. A shingle hit gives every passage containing it, with a null ``distance``.
    """
    step = max(_SEGMENT_WORDS, max_item_words)
    start = col("start")
    n_words = col("n_words")
    base = col("base")
    probes = _build_probes(
        _split_segments(docs, step, overlap=max_item_words),
        _collect_window_shapes(index.frame),
        shingle_words,
    )
    aligned_start = start - col("offset")
    # Shingle hits have no offset, so they are bucketed by item length. Hits in the same bucket share a region.
    bucket_start = start - start % n_words
    earliest = coalesce(aligned_start, bucket_start + shingle_words - n_words)
    latest = coalesce(
        aligned_start, least(bucket_start + n_words - 1, size("words") - shingle_words)
    )
    # A passage belongs to the segment in which it starts. Only the start of a document can truncate it on the left.
    earliest = greatest(earliest, when(base > 0, 0))
    latest = least(latest, lit(step - 1))
    region_start = greatest(earliest, lit(0))
    hits = _probe_index(probes, index, radius, index_rows).filter(earliest <= latest)
    return hits.select(
        "doc",
        "item",
        "n_words",
        (base + earliest).alias("earliest"),
        (base + latest).alias("latest"),
        F.slice("words", region_start + 1, latest + n_words - region_start).alias(
            "region"
        ),
        "distance",
    )


def _probe_index(
    probes: DataFrame, index: MaterializedTable, radius: int, index_rows: int
) -> DataFrame:
    """Join ``probes`` to ``index``, keeping exact shingle matches and windows within Hamming distance ``radius``."""
    flip_masks = [
        sum(1 << bit for bit in bits)
        for count in range(radius // _NUM_BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), count)
    ]
    targets = index.frame
    # Either side can be expanded with key variants. Expand the index if it fits, since that needs fewer lookups.
    if index.totals["window_keys"] * len(flip_masks) <= index_rows:
        targets = _with_bit_flip_variants(targets, flip_masks)
    else:
        probes = _with_bit_flip_variants(probes, flip_masks)
    targets = targets.selectExpr(
        "key", "fingerprint AS target", "item", "offset", "n_words"
    )

    diff_bits = col("fingerprint").bitwiseXOR(col("target"))
    pairs = probes.join(broadcast(targets), "key").withColumn(
        "distance", bit_count(diff_bits)
    )
    # A pair of windows can join on several blocks. Deduplicate by keeping only the first matching block.
    blocks = map(lit, range(_NUM_BLOCKS))
    matching_blocks = [
        when(
            bit_count(_extract_block(diff_bits, block)) <= radius // _NUM_BLOCKS, block
        )
        for block in blocks
    ]
    is_window_match = (col("distance") <= radius) & (
        col("block") == coalesce(*matching_blocks)
    )
    return pairs.filter(col("target").isNull() | is_window_match)


def _build_shingle_index(
    weighted_items: DataFrame, shingle_words: int, similarity: float
) -> DataFrame:
    """Index each item's shingles, omitting the lowest-weight ones that together cannot reach ``similarity``.

    Items shorter than a shingle are skipped: they can only match exactly, which the window lookup already covers.
    """
    eligible_items = weighted_items.withColumn("n_words", size("words")).filter(
        col("n_words") >= shingle_words
    )
    exploded = eligible_items.select(
        "item",
        "n_words",
        inline(arrays_zip("shingles", "weights")).alias("shingle", "weight"),
    )
    by_item = Window.partitionBy("item")
    cumulative_share = F.sum("weight").over(
        by_item.orderBy("weight", "shingle")
    ) / F.sum("weight").over(by_item)
    keys = exploded.withColumn("share", cumulative_share).filter(
        col("share") >= similarity - _EPSILON
    )
    level, chunks = map(lit, _SHINGLE_SHAPE)
    return keys.select(
        "item",
        "n_words",
        level.alias("level"),
        chunks.alias("chunks"),
        col("shingle").alias("key"),
    )


def _find_candidate_passages(regions: DataFrame, shingle_words: int) -> DataFrame:
    """Return the passages in ``regions`` that share enough shingles with their item to be a possible match.

    Each row has the passage's ``first_word`` and ``n_words``, and its distinct shingles in ``found``.
    """

    def has_min_overlap(shingles: Column) -> Column:
        return size(array_intersect("shingles", shingles)) >= col("needed")

    # Prefilter on words, which is cheaper. Each missing word, except the item's last few, starts a missing shingle.
    min_missing = size(array_except("words", "region")) - (shingle_words - 1)
    prefiltered = regions.filter(size("shingles") - min_missing >= col("needed"))
    hashed = prefiltered.withColumn(
        "in_order", _hash_shingles(col("region"), shingle_words)
    )
    starts = when(has_min_overlap(col("in_order")), sequence("earliest", "latest"))
    region_start = greatest("earliest", lit(0))
    first_word = greatest("start", lit(0))
    n_words = (
        least(col("start") + col("n_words"), region_start + size("region")) - first_word
    )
    passage_shingles = F.slice(
        "in_order",
        first_word - region_start + 1,
        greatest(n_words - shingle_words + 1, lit(1)),
    )
    passages = hashed.withColumn("start", explode(starts)).filter(
        has_min_overlap(passage_shingles)
    )
    return passages.withColumns(
        {
            "first_word": first_word,
            "n_words": n_words,
            "found": array_distinct(passage_shingles),
        }
    )


def _with_bit_flip_variants(df: DataFrame, flip_masks: Sequence[int]) -> DataFrame:
    row_masks = when(col("fingerprint").isNotNull(), lit(flip_masks)).otherwise(
        lit([0])
    )
    return (
        df.withColumn("flip", explode(row_masks))
        .withColumn("key", expr("key ^ flip"))
        .drop("flip")
    )


def _hash_words(text_col: str) -> Column:
    return transform(
        regexp_extract_all(lower(null_to_empty(text_col)), lit(_TOKEN_PATTERN), 0),
        lambda word: xxhash64(word),
    )


def _split_segments(docs: DataFrame, step: int, overlap: int) -> DataFrame:
    """Return ``(doc, base, words)`` segments of word hashes, ``step`` words apart and overlapping by ``overlap``."""

    def to_segments(words: Column) -> Column:
        bases = transform(index_range(ceil(size(words) / step)), lambda i: i * step)
        return transform(
            bases, lambda base: struct(base, F.slice(words, base + 1, step + overlap))
        )

    return docs.select(
        document_key(),
        inline(bind(_hash_words("text"), to_segments)).alias("base", "words"),
    )


def _build_item_windows(items: DataFrame) -> DataFrame:
    """Return ``(item, n_words, offset, level, chunks, fingerprint)`` for each item's windows at every offset.

    Each item uses the longest window that fits inside it regardless of stride alignment.
    """
    n_words = size("words")
    level = sum(
        (n_words + 1 >= 4 * 2**candidate_level).cast("int")
        for candidate_level in range(1, _MAX_LEVEL + 1)
    )
    stride = F.pow(2, level).cast("int")
    chunks = least(floor((n_words + 1) / stride) - 1, lit(_MAX_CHUNKS)).cast("int")
    items_with_shape = items.withColumns(
        {"n_words": n_words, "level": level, "chunks": chunks}
    )
    starts = items_with_shape.withColumn(
        "start", explode(index_range(n_words - chunks * stride + 1))
    )
    windows = _with_fingerprints(
        starts, _collect_window_shapes(items_with_shape)
    ).withColumnRenamed("start", "offset")
    fingerprint = get("fingerprints", col("chunks") - 1).alias("fingerprint")
    return windows.select("item", "n_words", "offset", "level", "chunks", fingerprint)


def _collect_window_shapes(windows: DataFrame) -> list[tuple[int, int]]:
    """Collect the distinct ``(level, chunks)`` pairs to the driver. There are a few dozen at most."""
    return sorted(
        map(tuple, windows.select("level", "chunks").distinct().collect())
    ) or [(0, 1)]


def _build_probes(
    segments: DataFrame, shapes: Sequence[tuple[int, int]], shingle_words: int
) -> DataFrame:
    """Return a row with a ``start`` and a join ``key`` for each shingle and window ``block`` of the given ``shapes``."""

    def make_lookup(chunks: int = 0, block: int = 0, shift: int = 0) -> Column:
        return struct(
            lit(chunks).alias("chunks"),
            lit(block).alias("block"),
            lit(shift).alias("shift"),
        )

    window_shapes = [shape for shape in shapes if shape != _SHINGLE_SHAPE]
    lookups = defaultdict(list)
    for level, chunks in window_shapes:
        lookups[level] += [make_lookup(chunks, block) for block in range(_NUM_BLOCKS)]
    if _SHINGLE_SHAPE in shapes:
        # At the shortest stride, each start position also probes the shingles up to the next start.
        min_level = min(lookups, default=0)
        lookups[min_level] += [
            make_lookup(shift=shift) for shift in range(2**min_level)
        ]
    levels = array(
        *(
            struct(lit(level), array(*level_lookups))
            for level, level_lookups in lookups.items()
        )
    )

    start = col("start")
    stride = expr("shiftleft(1, level)")
    is_window = col("chunks") > 0
    segment_levels = segments.select("*", inline(levels).alias("level", "lookups"))
    starts = segment_levels.withColumn(
        "start", explode(sequence(lit(0), size("words") - 1, stride))
    )
    probes = (
        _with_fingerprints(starts, window_shapes or [(0, 1)])
        .select("*", inline("lookups"))
        .withColumns(
            {
                "start": start + col("shift"),
                "fingerprint": get("fingerprints", col("chunks") - 1),
            }
        )
        .filter(
            start + when(is_window, col("chunks") * stride).otherwise(shingle_words)
            <= size("words")
        )
    )
    return probes.withColumn(
        "key", coalesce(_block_key(), _hash_shingle(col("words"), start, shingle_words))
    )


def _add(left: Sequence[Column], right: Sequence[Column]) -> list[Column]:
    """Add two bit-sliced counters. ``right`` must not be longer than ``left``.

    A counter stores the 64 per-bit counts of a SimHash transposed: its ``n``-th long holds the ``n``-th
    binary digit of every count. A few bitwise operations can therefore add all 64 counts in parallel.
    """
    digits = [left[0].bitwiseXOR(right[0])]
    carry = left[0].bitwiseAND(right[0])
    for left_digit, right_digit in zip_longest(left[1:], right[1:]):
        half_sum = (
            left_digit if right_digit is None else left_digit.bitwiseXOR(right_digit)
        )
        digits.append(half_sum.bitwiseXOR(carry))
        carry = half_sum.bitwiseAND(carry)
        if right_digit is not None:
            carry = carry.bitwiseOR(left_digit.bitwiseAND(right_digit))
    return [*digits, carry]


def _bits_above_count(counter: Sequence[Column], threshold: Column) -> Column:
    """Return a mask of the bits whose counts exceed ``threshold``, decided by the most significant differing digit."""
    above_mask = lit(0)
    for position, digit in enumerate(counter):
        threshold_zero_mask = getbit(threshold, lit(position)).cast("long") - 1
        above_mask = digit.bitwiseAND(threshold_zero_mask).bitwiseOR(
            above_mask.bitwiseAND(digit.bitwiseOR(threshold_zero_mask))
        )
    return above_mask


def _build_chunk_bit_counts(level: int) -> tuple[list[dict[str, Column]], list[Column]]:
    """Return projections that sum the bits of up to ``2**level`` words in ``chunk`` pairwise, and the final counter."""
    projections, counters = [], [
        [coalesce(get("chunk", i), lit(0))] for i in range(2**level)
    ]
    while len(counters) > 1:
        sums = [
            {
                f"part{pair_index}_{position}": digit
                for position, digit in enumerate(_add(*pair))
            }
            for pair_index, pair in enumerate(batched(counters, 2))
        ]
        projections.append(
            {name: digit for digits in sums for name, digit in digits.items()}
        )
        counters = [list(map(col, digits)) for digits in sums]
    return projections, counters[0]


def _with_fingerprints(
    starts: DataFrame, shapes: Sequence[tuple[int, int]]
) -> DataFrame:
    """Add ``fingerprints``: the SimHashes of the first 1, 2, ... chunks from each row's ``start``, at its ``level``.

    Chunk counts not in ``shapes`` are left null. Each window's counter is built incrementally from the previous
    one in plain columns, because Spark generates code for those but interprets higher-order function lambdas.
    """
    max_level = max(shapes)[0]
    chunk_counts = {chunks for _, chunks in shapes}
    stride = expr("shiftleft(1, level)")
    projections, chunk_counter = _build_chunk_bit_counts(max_level)
    windows = starts
    counter = []
    fingerprint_cols = []
    for chunks in range(1, max(chunk_counts) + 1):
        # explode gives each chunk its own generated Java method. A single method would be too large to JIT-compile.
        chunk = F.slice("words", col("start") + (chunks - 1) * stride + 1, stride)
        windows = windows.withColumn("chunk", explode(array(chunk)))
        for projection in projections:
            windows = windows.withColumns(projection)
        digits = _add(counter, chunk_counter) if counter else chunk_counter
        sums = {
            f"sum{position}": digits[position]
            for position in range((chunks << max_level).bit_length())
        }
        counter = list(map(col, sums))
        col_name = f"fingerprint{chunks}"
        majority_bits = (
            _bits_above_count(counter, shiftright(chunks * stride, 1))
            if chunks in chunk_counts
            else lit(None)
        )
        windows = windows.withColumns(sums).withColumn(col_name, majority_bits)
        fingerprint_cols.append(col_name)
    return windows.select(
        *starts.columns, array(*fingerprint_cols).alias("fingerprints")
    )


def _extract_block(bits: Column, block_index: Column) -> Column:
    return call_function(
        "shiftrightunsigned", bits, block_index * _BLOCK_BITS
    ).bitwiseAND(2**_BLOCK_BITS - 1)


def _block_key() -> Column:
    """Build the join key for one fingerprint ``block`` from the window shape, the block index and the block's bits."""
    shape = (col("level") * (_MAX_CHUNKS + 1) + col("chunks")).cast("long")
    block = col("block")
    return shiftleft(shape * _NUM_BLOCKS + block, _BLOCK_BITS) + _extract_block(
        col("fingerprint"), block
    )


def _hash_shingle(words: Column, start: Column, shingle_words: int) -> Column:
    """Hash up to ``shingle_words`` words. Each is read by index, because a slice in a lambda copies the whole array."""
    return xxhash64(*(get(words, start + i) for i in range(shingle_words)))


def _hash_shingles(words: Column, shingle_words: int) -> Column:
    starts = index_range(greatest(size(words) - shingle_words + 1, lit(1)))
    return transform(starts, lambda start: _hash_shingle(words, start, shingle_words))


def _compute_shingle_weights(
    items: MaterializedTable, shingle_words: int, similarity: float
) -> MaterializedTable:
    """Return ``(item, shingles, weights, words, needed)`` with an IDF weight for each shingle.

    A shingle that occurs in ``n`` of ``N`` items has weight ``log(1 + N / n)``. A passage that
    contains fewer than ``needed`` of the item's shingles cannot reach ``similarity``.
    """
    shingles = array_distinct(_hash_shingles(col("words"), shingle_words))
    item_shingles = items.frame.select("item", explode(shingles).alias("shingle"))
    weights = store(
        item_shingles.groupBy("shingle").agg(
            log1p(items.rows / F.count("*")).alias("weight")
        )
    )
    entries = sort_array(collect_list(struct("shingle", "weight")))
    by_item = lookup_join(item_shingles, weights, "shingle").groupBy("item")
    weighted_items = by_item.agg(
        entries["shingle"].alias("shingles"), entries["weight"].alias("weights")
    )
    total_weight = total(col("weights"), lambda weight: weight, "double")
    min_overlap = (similarity - _EPSILON) * total_weight / array_max("weights")
    return store(
        weighted_items.join(items.frame, "item").withColumn("needed", min_overlap)
    )


def _weighted_jaccard(
    passage_shingles: Column, n_items: int, min_similarity: float
) -> Column:
    """Compute the weighted Jaccard similarity of a passage and an item. Shingles not in the item get the maximum weight.

    The unweighted fraction of the passage's shingles that occur in the item is therefore an upper bound.
    If that is below ``min_similarity``, the weight lookup is skipped and the result is null.
    """

    def get_weight(shingle: Column) -> Column:
        return element_at("weights", array_position("shingles", shingle).cast("int"))

    def compute_score(n_extra: Column) -> Column:
        total_weight = total(col("weights"), lambda weight: weight, "double")
        missing_weight = total(
            array_except("shingles", passage_shingles), get_weight, "double"
        )
        score = F.round(
            (total_weight - missing_weight)
            / (total_weight + n_extra * math.log1p(n_items)),
            9,
        )
        return when(
            (size(passage_shingles) - n_extra) / size(passage_shingles)
            >= min_similarity,
            score,
        )

    return bind(size(array_except(passage_shingles, "shingles")), compute_score)
