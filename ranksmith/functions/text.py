"""Tokenization and term weighting."""

from __future__ import annotations

import operator
from collections.abc import Collection
from functools import reduce
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    call_function,
    col,
    lit,
    log10,
    lower,
    regexp_extract_all,
    split,
    transform,
)

IdfForm = Literal["floor", "exact"]

# Delimiter for composite key parts and list items in text output.
LIST_SEPARATOR = "#####"

# Use explicit character classes because \b and \w behave differently across Java versions.
_WORD_CHAR = r"[\p{L}\p{Nd}_]"
_BLANK_CHAR = r"[ \t\x0B\f]"
_NON_WORD_CHAR = r"[^\p{L}\p{Nd}_\r\n]"
_PUNCTUATION_CHAR = r"[^\p{L}\p{Nd}_\r\n \t\x0B\f]"

# The capture group matches a word, a run of non-word characters at the end of a line, or such a run up to
# its last punctuation character before a word. Whitespace adjacent to a word is consumed outside the group.
_TERM_PATTERN = rf"(?:{_BLANK_CHAR}+(?={_WORD_CHAR}))?({_WORD_CHAR}+|{_NON_WORD_CHAR}++(?!{_WORD_CHAR})|{_NON_WORD_CHAR}*{_PUNCTUATION_CHAR}){_BLANK_CHAR}*"

_MAX_SUBSTRING_TESTS = 8


def cased_terms(text: Column | str) -> Column:
    """Tokenize ``text`` into words and punctuation runs, preserving order and case. Tokens never span lines.

    ``"a, - B"`` yields ``"a"``, ``", -"`` and ``"B"``. Lowercase after tokenizing, not before:
    lowercasing can expand a letter into a letter plus a combining mark, which would shift a token boundary.
    """
    return regexp_extract_all(text, lit(_TERM_PATTERN), 1)


def tokenize_lowercase(text: Column | str) -> Column:
    """Tokenize ``text`` into an array of lowercase terms. If you explode the array, lowercasing afterwards is faster."""
    return transform(cased_terms(text), lower)


def may_contain_any(text: Column, words: Collection[str]) -> Column:
    """Return a prefilter that is true whenever any of ``words`` is a term in ``text``.

    It is much cheaper than tokenizing, but may give false positives.
    """
    # Sigma is the only letter whose lowercase form depends on the surrounding characters.
    if len(words) > _MAX_SUBSTRING_TESTS or any(
        sigma in word for word in words for sigma in "σς"
    ):
        return lit(True)
    return reduce(
        operator.or_, (lower(text).contains(word) for word in words), lit(False)
    )


def split_query(query_text: Column | str) -> Column:
    """Split a query on spaces into non-empty tokens, preserving case and duplicates."""
    return array_remove(split(query_text, " "), "")


def log_term_frequency(term_count: Column | str) -> Column:
    """Compute the log-scaled term frequency, ``1 + log10(term_count)``."""
    return 1 + log10(term_count)


def inverse_frequency(
    n_docs: int, doc_freq: Column | str, form: IdfForm = "floor"
) -> Column:
    """Compute the IDF, ``log10(1 + n_docs / doc_freq)``, using integer division unless ``form`` is ``"exact"``."""
    if form not in ("floor", "exact"):
        raise ValueError(f"unknown IDF form {form!r}")
    n_docs_col = lit(n_docs).cast("long")
    doc_freq_col = col(doc_freq) if isinstance(doc_freq, str) else doc_freq
    ratio = (
        call_function("div", n_docs_col, doc_freq_col)
        if form == "floor"
        else n_docs_col / doc_freq_col
    )
    return log10(1 + ratio)
