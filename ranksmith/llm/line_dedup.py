"""Deduplicate runs of lines across a corpus using winnowing, keeping the first occurrence.

The minimum line hash in each window of lines is selected as a fingerprint. Identical runs contain
identical windows and therefore share a fingerprint. Positions are joined on fingerprint, and only
those with a match (anchors) are extended to the surrounding lines.

A boilerplate line can be the fingerprint of a third of the corpus, so matches are not extended
pairwise. Instead, all positions of a fingerprint are extended at once and grouped by the result,
and the earliest in each group is treated as the original. Overlapping matches are then merged into
runs. This deletes exactly the same lines as pairwise extension, but is linear in the number of positions.

A duplicate passage may also start and end mid-line, leaving its complete lines below the minimum run
length. Every short line is therefore also fingerprinted with its context on either side, and extended
word by word.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_min,
    array_position,
    array_remove,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ranksmith.llm.expressions import (
    WHITESPACE,
    WORD_PATTERN,
    bind,
    null_to_empty,
    index_range,
    total,
    split_on_whitespace,
)
from ranksmith.llm.frames import document_key, pack_row, store, unpack_row
from ranksmith.operators.common.columns import with_columns_evaluated_once
from ranksmith.operators.common.joins import lookup_join
from ranksmith.runtime.scratch import MaterializedTable, clears_checkpoints


@dataclass(frozen=True)
class MinRunLength:
    """Minimum length of a duplicate run: either ``lines`` lines, or ``words`` words including adjacent matching words."""

    lines: int = 3
    words: int = 50

    def __post_init__(self) -> None:
        if self.lines < 1 or self.words < 1:
            raise ValueError("a run needs at least one line and one word")

    def is_reached(self, run: Column) -> Column:
        return (size(run) >= self.lines) | (
            total(run, lambda line: line["words"]) >= self.words
        )


@clears_checkpoints
def delete_repeated_runs(
    docs: DataFrame, shortest: MinRunLength = MinRunLength()
) -> DataFrame:
    """Delete from ``text`` every run of lines that meets the ``shortest`` threshold and has an earlier occurrence.

    An occurrence is earlier if it starts in a document with a smaller id, or earlier in the same
    document. Lines are split on LF and compared by hash after trimming whitespace. Blank lines do not
    break a run, and are deleted if they fall inside one. Matching words before and after a run count
    towards its length, but only complete matching lines are deleted. All other text is preserved byte for byte.

    Every row is returned with two added columns: ``n_deleted_lines``, and ``deleted_runs``, which holds
    the zero-based ``first_line`` and ``last_line`` of each deleted range. Existing columns with these
    names are overwritten. Null text stays null, and fully duplicated text becomes empty. Rows with the
    same id and text are treated as one document and get the same result. Null ids sort first.
    """
    deleted_lines = coalesce("deleted", array().cast("array<int>"))
    n_deleted = size(deleted_lines).cast("long").alias("n_deleted_lines")
    return unpack_row(
        _deduplicate_packed_rows(docs, shortest),
        "text",
        n_deleted,
        _consecutive_ranges(deleted_lines).alias("deleted_runs"),
    )


@clears_checkpoints
def drop_repeated_text(
    docs: DataFrame, shortest: MinRunLength = MinRunLength()
) -> DataFrame:
    """Apply :func:`delete_repeated_runs` without adding columns, and drop documents whose words are all deleted.

    If there is an ``n_chars`` column, it is recomputed for rows whose text changed.
    """
    is_unchanged = col("deleted").isNull()
    n_chars = (
        when(is_unchanged, col("row.n_chars"))
        .otherwise(F.length("text"))
        .alias("n_chars")
    )
    remaining_docs = _deduplicate_packed_rows(docs, shortest).filter(
        is_unchanged | col("text").rlike(WORD_PATTERN)
    )
    return unpack_row(
        remaining_docs, "text", *([n_chars] if "n_chars" in docs.columns else [])
    )


def _deduplicate_packed_rows(docs: DataFrame, shortest: MinRunLength) -> DataFrame:
    """Return each packed row with its deduplicated ``text`` and ``deleted`` line numbers (null if there are none)."""
    line_summaries = store(
        docs.select(
            document_key(), inline(array(_summarize_lines(null_to_empty("text"))))
        )
    )
    doc_lines = line_summaries.frame.select(
        "doc", arrays_zip("hash", "check", "words", "number").alias("lines")
    )
    matches = store(
        _extend_anchors(
            doc_lines.join(_find_shared_fingerprints(doc_lines, shortest), "doc"),
            shortest,
        )
    )
    run_deletions = store(_merge_line_numbers(_find_duplicate_lines(matches)))
    passage_deletions = _find_duplicate_passage_lines(
        line_summaries.like(docs.select(document_key(), "text")),
        run_deletions,
        shortest.words,
    )
    deletions = store(_merge_line_numbers(run_deletions.frame.union(passage_deletions)))
    joined = lookup_join(
        line_summaries.like(pack_row(docs, document_key())), deletions, "doc", "left"
    )
    deduped_text = bind(
        split("row.text", "\n"),
        lambda all_lines: _remove_lines(all_lines, col("deleted")),
    )
    return with_columns_evaluated_once(
        joined,
        text=when(col("deleted").isNull(), col("row.text")).otherwise(deduped_text),
    )


def _summarize_lines(text: Column) -> Column:
    """Return parallel arrays of two independent hashes, the word count and the line number of each non-blank line."""

    def summarize(lines: Column) -> Column:
        def build_summary(line_numbers: Column) -> Column:
            return struct(
                transform(line_numbers, lambda idx: xxhash64(lines[idx])).alias("hash"),
                transform(
                    line_numbers, lambda idx: xxhash64(lit("check"), lines[idx])
                ).alias("check"),
                transform(
                    line_numbers, lambda idx: size(split_on_whitespace(lines[idx]))
                ).alias("words"),
                line_numbers.alias("number"),
            )

        return bind(
            F.filter(index_range(size(lines)), lambda idx: lines[idx] != ""),
            build_summary,
        )

    return bind(_split_trimmed_lines(text), summarize)


def _split_trimmed_lines(text: Column) -> Column:
    return transform(split(text, "\n"), lambda line: btrim(line, lit(WHITESPACE)))


def _winnow(lines: Column, shortest: MinRunLength) -> Column:
    """Return ``(at, fingerprint)`` for the minimum hash in each window.

    A window is the shortest run from a given line that meets the ``shortest`` threshold.
    """

    def window_argmin(start: Column) -> Column:
        windows = [
            F.slice(lines, start + 1, length) for length in range(1, shortest.lines + 1)
        ]
        hashes = coalesce(
            *(when(shortest.is_reached(window), window["hash"]) for window in windows)
        )
        return bind(
            hashes,
            lambda window: start
            + array_position(window, array_min(window)).cast("int")
            - 1,
        )

    min_indices = array_distinct(
        array_compact(transform(index_range(size(lines)), window_argmin))
    )
    return transform(
        min_indices,
        lambda idx: struct(idx.alias("at"), lines[idx]["hash"].alias("fingerprint")),
    )


def _find_shared_fingerprints(
    doc_lines: DataFrame, shortest: MinRunLength
) -> DataFrame:
    """Return ``(doc, anchors)`` with each document's winnowed positions whose fingerprint is selected more than once."""
    fingerprints = store(
        doc_lines.select("doc", inline(_winnow(col("lines"), shortest)))
    )
    shared_fingerprints = store(
        fingerprints.frame.groupBy("fingerprint")
        .count()
        .filter(col("count") > 1)
        .drop("count")
    )
    anchors = lookup_join(fingerprints, shared_fingerprints, "fingerprint", "left_semi")
    return anchors.groupBy("doc").agg(collect_set("at").alias("anchors"))


def _extend_anchors(anchored_docs: DataFrame, shortest: MinRunLength) -> DataFrame:
    """Extend each anchor in both directions to runs that meet the ``shortest`` threshold.

    Returns one ``(fingerprint, extension, doc, first, last)`` row per extension. Longer matches need
    no separate rows because each is the union of the shorter matches it contains.
    """
    lines = col("lines")

    def build_extensions(anchor: Column) -> Column:
        runs = [
            when(
                (anchor >= n_before) & (anchor + n_after < size(lines)),
                F.slice(lines, anchor - n_before + 1, n_before + 1 + n_after),
            )
            for n_before in range(shortest.lines)
            for n_after in range(shortest.lines - n_before)
        ]
        return transform(
            F.filter(
                array(*runs), lambda run: run.isNotNull() & shortest.is_reached(run)
            ),
            lambda run: struct(
                lines[anchor]["hash"].alias("fingerprint"),
                xxhash64(run["check"]).alias("extension"),
                array_min(run["number"]).alias("first"),
                array_max(run["number"]).alias("last"),
            ),
        )

    return anchored_docs.select(
        "doc", inline(flatten(transform("anchors", build_extensions)))
    )


@clears_checkpoints
def _find_duplicate_passage_lines(
    texts: MaterializedTable, settled: MaterializedTable, length: int
) -> DataFrame:
    """Return ``(doc, deleted)`` for short pieces that lie within a duplicate passage of ``length`` words.

    ``settled`` holds the lines already marked for deletion. A fingerprint is skipped if all its later
    occurrences are in ``settled``, which avoids extending exact copies.
    """
    fingerprints = store(
        _fingerprint_half_contexts(_extract_short_pieces(texts.frame, length), length)
    )
    already_deleted = settled.frame.select("doc", explode("deleted").alias("first"))
    unresolved = _drop_first_occurrences(fingerprints, "fingerprint").join(
        already_deleted, ["doc", "first"], "left_anti"
    )
    candidates = lookup_join(
        fingerprints,
        store(unresolved.select("fingerprint").distinct()),
        "fingerprint",
        "left_semi",
    )
    anchored_docs = lookup_join(
        texts,
        store(candidates.groupBy("doc").agg(collect_set("at").alias("anchors"))),
        "doc",
    )
    return _find_duplicate_lines(
        store(
            _extend_anchors_by_words(
                _extract_short_pieces(anchored_docs, length), length
            )
        )
    )


def _extract_short_pieces(texts: DataFrame, length: int) -> DataFrame:
    """Replace the ``text`` column with its ``words`` and its ``pieces`` of fewer than ``length`` words.

    A piece is either a non-blank line or the blank gap between two such lines. A gap is a duplicate
    when both surrounding lines are. Each piece has a ``hash``, the ``first`` and ``last`` line to
    delete, and ``start`` and ``end`` word offsets.
    """
    text = null_to_empty("text")
    lines = col("lines")
    offsets = col("offsets")

    def extract_words_and_offsets(tokens: Column) -> Column:
        newline_indices = F.filter(
            index_range(size(tokens)), lambda idx: tokens[idx] == "\n"
        )
        return array(
            struct(
                array_remove(tokens, "\n"),
                transform(newline_indices, lambda idx, line_number: idx - line_number),
            )
        )

    def build_piece(start_line: Column, end_line: Column, inset: int) -> Column:
        return struct(
            xxhash64(lit(inset), lines[start_line], lines[end_line]).alias("hash"),
            (start_line + inset).alias("first"),
            (end_line - inset).alias("last"),
            offsets[start_line].alias("start"),
            offsets[end_line + 1].alias("end"),
        )

    def build_short_pieces(line_numbers: Column) -> Column:
        def build_gap_piece(start_line: Column, idx: Column) -> Column:
            return when(
                get(line_numbers, idx + 1) > start_line + 1,
                build_piece(start_line, get(line_numbers, idx + 1), 1),
            )

        all_pieces = concat(
            transform(line_numbers, lambda n: build_piece(n, n, 0)),
            transform(line_numbers, build_gap_piece),
        )
        return F.filter(
            all_pieces, lambda piece: piece["end"] - piece["start"] < length
        )

    tokens = regexp_extract_all(
        concat(lit("\n"), text, lit("\n")), lit(rf"{WORD_PATTERN}|\n"), 0
    )
    with_words = texts.select(
        "*", inline(bind(tokens, extract_words_and_offsets)).alias("words", "offsets")
    )
    with_lines = with_columns_evaluated_once(
        with_words, lines=_split_trimmed_lines(text)
    )
    non_blank_indices = F.filter(index_range(size(lines)), lambda idx: lines[idx] != "")
    return with_columns_evaluated_once(
        with_lines, pieces=bind(non_blank_indices, build_short_pieces)
    ).drop("text", "lines", "offsets")


def _fingerprint_half_contexts(doc_pieces: DataFrame, length: int) -> DataFrame:
    """Return ``(doc, at, first, fingerprint)`` for each piece, hashed separately with its left and right context.

    Each context is half the words the piece needs to reach ``length``, so any passage of ``length``
    words that contains the piece also contains at least one of the two contexts.
    """
    words = col("words")

    def fingerprint_piece(piece: Column, idx: Column) -> Column:
        context_size = shiftright(length - piece["end"] + piece["start"] + 1, 1)
        side_hashes = [
            when(
                start.between(0, size(words) - context_size),
                xxhash64(
                    piece["hash"], lit(side), F.slice(words, start + 1, context_size)
                ),
            )
            for side, start in enumerate([piece["start"] - context_size, piece["end"]])
        ]
        return struct(
            idx.alias("at"),
            piece["first"].alias("first"),
            array_compact(array(*side_hashes)).alias("sides"),
        )

    piece_fingerprints = doc_pieces.select(
        "doc", inline(transform("pieces", fingerprint_piece))
    )
    return piece_fingerprints.select(
        "doc", "at", "first", explode("sides").alias("fingerprint")
    )


def _extend_anchors_by_words(anchored_docs: DataFrame, length: int) -> DataFrame:
    """Return ``(fingerprint, extension, doc, first, last)`` for each ``length``-word window containing an anchored piece."""
    words = col("words")

    def build_extensions(piece: Column) -> Column:
        min_start = greatest(piece["end"] - length, lit(0))
        max_start = least(piece["start"], size(words) - length)
        return transform(
            transform(
                index_range(max_start - min_start + 1), lambda shift: min_start + shift
            ),
            lambda start: struct(
                piece["hash"].alias("fingerprint"),
                xxhash64(
                    piece["start"] - start, F.slice(words, start + 1, length)
                ).alias("extension"),
                piece["first"].alias("first"),
                piece["last"].alias("last"),
            ),
        )

    extensions = transform(
        "anchors", lambda anchor: build_extensions(col("pieces")[anchor])
    )
    return anchored_docs.select("doc", inline(flatten(extensions)))


def _drop_first_occurrences(
    occurrences: MaterializedTable, *key_cols: str
) -> DataFrame:
    """Return all ``occurrences`` except the earliest in each ``key_cols`` group."""
    position = struct("doc", "first")
    groups = occurrences.frame.groupBy(*key_cols).agg(
        F.min(position).alias("earliest"), count("*").alias("n")
    )
    return lookup_join(
        occurrences, store(groups.filter(col("n") > 1).drop("n")), key_cols
    ).filter(position > col("earliest"))


def _find_duplicate_lines(matches: MaterializedTable) -> DataFrame:
    """Return ``(doc, deleted)`` with the line numbers of every match except its first occurrence."""
    return _drop_first_occurrences(matches, "fingerprint", "extension").select(
        "doc", sequence("first", "last").alias("deleted")
    )


def _merge_line_numbers(deletions: DataFrame) -> DataFrame:
    """Aggregate to one ``(doc, deleted)`` row per document, with sorted, distinct line numbers."""
    line_numbers = flatten(collect_set("deleted"))
    return deletions.groupBy("doc").agg(
        sort_array(array_distinct(line_numbers)).alias("deleted")
    )


def _remove_lines(lines: Column, line_numbers: Column) -> Column:
    return array_join(
        transform(
            array_except(index_range(size(lines)), line_numbers), lambda idx: lines[idx]
        ),
        "\n",
    )


def _consecutive_ranges(line_numbers: Column) -> Column:
    """Collapse sorted ``line_numbers`` into ``(first_line, last_line)`` ranges of consecutive values."""
    range_starts = F.filter(
        line_numbers,
        lambda number, idx: ~get(line_numbers, idx - 1).eqNullSafe(number - 1),
    )
    range_ends = F.filter(
        line_numbers,
        lambda number, idx: ~get(line_numbers, idx + 1).eqNullSafe(number + 1),
    )
    return zip_with(
        range_starts,
        range_ends,
        lambda first, last: struct(first.alias("first_line"), last.alias("last_line")),
    )
