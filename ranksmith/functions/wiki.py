"""Extract titles, bodies and links from wiki markup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
)

# Dump format: one page per line, with a title element, a text element and [[links]].
# Each pattern also matches an unclosed opening delimiter, with an empty capture group, to avoid rescanning text.
_TITLE_PATTERN = r"(?s)<title>(?:(.+?)</title>)?"
_BODY_PATTERN = r"(?s)<text(?:(.+?)</text>)?"
_LINK_PATTERN = r"(?s)(\[\[.*?\]\])|\[\[.*"
_REDIRECT_PATTERN = r"(?i)\A[^>]*+>#REDIRECT"

_PADDING_PATTERN = r"\A[\x00-\x20]++|(?<![\x00-\x20])[\x00-\x20]++\z"


def trim_padding(text: Column) -> Column:
    """Strip leading and trailing spaces and control characters."""
    return regexp_replace(text, _PADDING_PATTERN, "")


def is_blank(line: Column) -> Column:
    """Return true if the line is null or contains only spaces and control characters."""
    return line.isNull() | ~line.rlike(r"[^\x00-\x20]")


def extract_title(line: Column) -> Column:
    """Return the untrimmed content of the first title element, or ``''`` if there is none."""
    return regexp_extract(line, _TITLE_PATTERN, 1)


def extract_body(line: Column) -> Column:
    """Return everything between the first ``<text`` and its closing tag, or ``''`` if there is none."""
    return regexp_extract(line, _BODY_PATTERN, 1)


def extract_link_targets(body: Column | str) -> Column:
    """Return the non-empty targets of the ``[[links]]`` in ``body``, in order and without normalization."""

    def strip_brackets(link: Column) -> Column:
        return replace(replace(link, lit("[[")), lit("]]"))

    return array_remove(
        transform(regexp_extract_all(body, lit(_LINK_PATTERN), 1), strip_brackets), ""
    )


def is_redirect(body: Column) -> Column:
    """Return true if the page text starts with ``#REDIRECT`` (case-insensitive)."""
    return body.rlike(_REDIRECT_PATTERN)


def normalize_link_target(target: Column) -> Column:
    """Normalize a link target to a page title by stripping ``|label``, ``#section`` and padding."""
    return trim_padding(regexp_extract(target, r"\A[^|#]*+", 0))
