"""A single-pass HTML tokenizer that tolerates malformed markup.

The standard library's parser rescans the rest of the page for every unclosed tag or comment,
so one pathological page can stall a task for hours.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import Literal

from ranksmith.runtime.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Matches a tag, comment or declaration. As in browsers, an unclosed one extends to the end of the page.
_MARKUP_RE = re.compile(
    r"""<(?: (?P<slash>/?) (?P<tag>[A-Za-z][^\s/>]*+) (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?
           | !-- (?:-?>|.*?(?:--!?>|\Z))
           | [!?/] [^>]*+ >? )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*)))?"""
)
_SELF_CLOSING_RE = re.compile(r"""(?<![^\s"'])/\Z""")

# End-tag patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_END_RES = {
    tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE | re.ASCII)
    for tag in ("script", "style")
}

# Matches a numeric character reference far beyond the Unicode range, which Python may refuse to convert to an int.
_OVERLONG_CHARREF_RE = re.compile(r"&#[0-9]{100,};?")


def tokenize_html(
    html: str,
) -> Iterator[tuple[Literal["start", "end", "text"], str, dict[str, str]]]:
    """Yield ``(type, tag name or decoded text, attributes)`` in document order, skipping script and style content."""
    html = _OVERLONG_CHARREF_RE.sub("�", html.removeprefix("﻿"))
    pos = 0
    while markup := _MARKUP_RE.search(html, pos):
        if pos < markup.start():
            yield "text", unescape(html[pos : markup.start()]), {}
        pos = markup.end()
        tag = (markup["tag"] or "").lower()
        if not tag:
            continue
        if not markup["slash"]:
            raw_attributes = _ATTRIBUTE_RE.findall(markup["attributes"])
            yield "start", tag, {
                name.lower(): "".join(value) for name, *value in raw_attributes
            }
        if markup["slash"] or _SELF_CLOSING_RE.search(markup["attributes"][-2:]):
            yield "end", tag, {}
        elif tag in _RAW_TEXT_END_RES:
            end_tag = _RAW_TEXT_END_RES[tag].search(html, pos)
            pos = end_tag.start() if end_tag else len(html)
    if pos < len(html):
        yield "text", unescape(html[pos:]), {}
