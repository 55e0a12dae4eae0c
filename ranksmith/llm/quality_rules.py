"""Rule-based quality filtering: a table of thresholds, compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    get,
    least,
    length,
    lit,
    lower,
    ltrim,
    regexp_replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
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
from ranksmith.llm.frames import with_struct_fields

REPEAT_WINDOW = 8

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as by be at this are from have
    der die das und zu den von mit ist des sich nicht ein eine auf für im dem als
    de la le et les un une du en est que qui dans pour pas par sur au avec
    el y los las del se por con no para su al lo una es
    """.split())


@dataclass(frozen=True)
class QualityRule:
    """A text passes if ``count``, divided by ``per`` when set, is within the inclusive bounds.

    Both fields name columns added by :func:`apply_rules`. A ratio with a zero denominator passes.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float = float("-inf")
    at_most: float = float("inf")

    def fails(self, counts: Column) -> Column:
        value = (
            counts[self.count]
            if self.per is None
            else try_divide(counts[self.count], counts[self.per])
        )
        return coalesce(~value.between(self.at_least, self.at_most), lit(False))


# Language-independent rules that every text must pass.
BASE_RULES = (
    QualityRule("length", "n_words", at_least=20),
    QualityRule("repeated_words", "n_repeat_words", per="n_words", at_most=0.3),
)
PROSE_RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", at_least=2, at_most=15),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.2),
    QualityRule("letters", "n_letters", per="word_chars", at_least=0.5),
    QualityRule("capitals", "n_capitals", per="n_letters", at_most=0.5),
    QualityRule("stop_words", "n_stop_words", per="n_words", at_least=0.03),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add counts for each row's ``text``, the names of its ``failed_rules``, and ``kept``, true if no rule failed.

    ``n_words``           tokens delimited by ASCII whitespace
    ``word_chars``        code points in words; ``n_letters`` counts letters and combining marks, ``n_capitals`` uppercase
    ``n_symbols``         characters in ``#*$%&|<>``
    ``n_stop_words``      words whose lowercase form is in ``stop_words``
    ``n_repeat_words``    words covered by an 8-gram that occurs more than once, including its first occurrence
    ``n_lines``           non-blank lines; of these, ``n_dup_lines`` duplicate an earlier line,
                          ``n_bullet_lines`` start with a bullet and ``n_ellipsis_lines`` end with an ellipsis

    Each row is evaluated independently on its full text, with no shuffle, so duplicate rows get identical results.
    Null text is treated as empty, so its counts are 0. Existing columns with the output names are overwritten.
    """
    counts = _counts(null_to_empty("text"), stop_words)

    def evaluate_rules(metrics: Column) -> Column:
        rule_names = array(
            *(when(rule.fails(metrics), rule.name) for rule in rules)
        ).cast("array<string>")
        failed_rules = array_compact(rule_names)
        return metrics.withField("failed_rules", failed_rules).withField(
            "kept", size(failed_rules) == 0
        )

    return with_struct_fields(docs, bind(counts, evaluate_rules))


def _counts(text: Column, stop_words: Collection[str]) -> Column:
    def count_matching_chars(pattern: str) -> Column:
        return length(text) - length(regexp_replace(text, f"{pattern}+", ""))

    def build_counts_struct(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        word_chars = length(array_join(words, ""))
        counts = {
            "n_words": size(words),
            "word_chars": word_chars,
            "n_letters": word_chars
            - count_matching_chars(r"[^\p{L}\p{M}\x20\x09-\x0D]"),
            "n_capitals": count_matching_chars(r"\p{Lu}"),
            "n_symbols": count_matching_chars("[#*$%&|<>]"),
            "n_stop_words": size(
                F.filter(words, lambda word: lower(word).isin(*sorted(stop_words)))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(F.filter(lines, _starts_with_bullet)),
            "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind(
        struct(
            split_on_whitespace(text).alias("words"), non_blank_lines.alias("lines")
        ),
        build_counts_struct,
    )


def _starts_with_bullet(line: Column) -> Column:
    return substring(ltrim(line, lit(WHITESPACE)), 1, 1).isin(*"-*•‣◦▪")


def _ends_with_ellipsis(line: Column) -> Column:
    return bind(
        rtrim(line, lit(WHITESPACE)),
        lambda trimmed: trimmed.endswith("...") | trimmed.endswith("…"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a window of ``REPEAT_WINDOW`` words that occurs more than once.

    Sorting the windows by hash makes duplicates adjacent, which keeps the cost near linear in the text length.
    """

    def hash_window(start: Column) -> Column:
        return struct(
            xxhash64(F.slice(words, start + 1, REPEAT_WINDOW)).alias("hash"),
            start.alias("start"),
        )

    def find_duplicate_starts(windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return window["hash"].isin(
                get(windows, index - 1)["hash"], get(windows, index + 1)["hash"]
            )

        return sort_array(F.filter(windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, index: get(starts, index + 1) - start)
        return total(gaps, lambda gap: least(gap, lit(REPEAT_WINDOW)))

    sorted_windows = sort_array(
        transform(index_range(size(words) - REPEAT_WINDOW + 1), hash_window)
    )
    return bind(bind(sorted_windows, find_duplicate_starts), count_covered_words)
