"""Split an HTML page into text blocks grouped by tag path. ``html_extraction`` selects which paths to keep."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate

from ranksmith.llm.html_markup import tokenize_html
from ranksmith.runtime.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

OUTLINE_TYPE = (
    "array<struct<blocks: array<struct<position: int, text: string>>, link_chars: long, is_heading: boolean, "
    "in_furniture: boolean, in_article: boolean, has_title: boolean, scope_start: int, scope_end: int>>"
)

# HTML elements grouped by how they render: block-level, void (no content), or non-text.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Tags and class/id/role words that indicate boilerplate around the main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_WORDS = _BOILERPLATE_TAGS | frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies form masthead modal navbar navigation newsletter notice pagination popup promo "
    "related replies reply share sidebar social sponsor sponsored subscribe widget".split()
)
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_CONTENT_MODIFIER_RE = re.compile(r"(?<!\S)(?:has|with|no|tag|category)-\S*")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, repr=False, slots=True)
class _BlockElement:
    """A block-level element spanning the text blocks from ``start`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    names: tuple[str, ...]
    parent: _BlockElement | None
    start: int
    end: int = 0
    title_at: int | None = None
    holds_main: bool = False
    path: int = 0
    in_furniture: bool = False
    article: _BlockElement | None = None

    @property
    def is_bare(self) -> bool:
        return self.tag in ("div", "td") and not self.names


class _BlockParser:
    """Parse HTML into ``blocks`` of (element, text, link character count), closing unclosed tags as browsers do."""

    def __init__(self) -> None:
        self.boxes = [_BlockElement("body", (), None, 0)]
        self.blocks: list[tuple[_BlockElement, str, int]] = []
        self._open = [("", self.boxes[0], False)]
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def read(self, html: str) -> None:
        for token_type, content, attributes in tokenize_html(html):
            if token_type == "start":
                self._start(content, attributes)
            elif token_type == "end":
                self._end(content)
            elif not self._open[-1][2]:
                self._pieces.append(content)
                self._link_chars += len(content.strip()) if self._n_open["a"] else 0
        while len(self._open) > 1:
            self._end(self._open[-1][0])
        self._end_block()
        self.boxes[0].end = len(self.blocks)

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in ("br", "hr"):
            self._pieces.append(" ")
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        names, is_hidden = _parse_attributes(attributes)
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self._open[-1][1].tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, "").split(),
            ):
                self._end(self._open[-1][1].tag)
        _, element, skip_text = self._open[-1]
        if tag in _BLOCK_TAGS:
            element = _BlockElement(tag, names, element, len(self.blocks))
            self.boxes.append(element)
        else:
            skip_text = (
                skip_text
                or tag in _SKIPPED_TAGS
                or not (_BOILERPLATE_WORDS.isdisjoint(names) or self._n_open["pre"])
            )
        self._open.append((tag, element, skip_text or is_hidden))
        self._n_open[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if not self._n_open[tag]:
            return
        while True:
            closed_tag, element, _ = self._open[-1]
            if closed_tag in _BLOCK_TAGS:
                self._end_block()
                element.end = len(self.blocks)
            self._open.pop()
            self._n_open[closed_tag] -= 1
            if closed_tag == tag:
                return

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                (self._open[-1][1], text, min(self._link_chars, len(text)))
            )
        self._pieces, self._link_chars = [], 0


def build_outline(html: str | None) -> list[dict]:
    """Return the page's text blocks grouped by root-to-leaf tag path. See ``OUTLINE_TYPE`` for the schema.

    A path's scope is the block range of its enclosing article or, if there is none, of the elements
    that contain its blocks.
    """
    parser = _BlockParser()
    parser.read(html or "")
    _annotate_tree(parser.boxes, [len(text) for _, text, _ in parser.blocks])
    paths: dict[tuple, dict] = {}
    for position, (element, text, link_chars) in enumerate(parser.blocks):
        start, end, has_title = _find_scope(element)
        key = (
            element.parent and element.parent.path,
            element.tag,
            element.names,
            element.in_furniture,
        )
        if key not in paths:
            paths[key] = {
                "blocks": [],
                "link_chars": 0,
                "is_heading": element.tag in _HEADING_TAGS,
                "in_furniture": element.in_furniture,
                "in_article": element.article is not None,
                "has_title": has_title,
                "scope_start": start,
            }
        paths[key]["blocks"].append((position, text))
        paths[key]["link_chars"] += link_chars
        paths[key]["scope_end"] = end
    return list(paths.values())


def _parse_attributes(
    attributes: dict[str, str | None],
) -> tuple[tuple[str, ...], bool]:
    """Return the lowercased words in an element's class, id and role, and whether the element is hidden."""
    if attributes.keys() <= {"href"}:
        return (), False
    name_text = _CONTENT_MODIFIER_RE.sub(
        "", " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    )
    is_hidden = (
        "hidden" in attributes
        or _HIDDEN_STYLE_RE.search(attributes.get("style") or "") is not None
    )
    return tuple(word.lower() for word in _NAME_WORD_RE.findall(name_text)), is_hidden


def _annotate_tree(elements: list[_BlockElement], block_lengths: list[int]) -> None:
    """Propagate title positions up the tree, then path ids, enclosing articles and boilerplate flags down it."""
    for element in reversed(elements[1:]):
        element.title_at = element.start if element.tag == "h1" else element.title_at
        element.holds_main |= element.tag == "main" or (
            element.tag == "article" and element.title_at is not None
        )
        element.parent.holds_main |= element.holds_main
        if element.title_at is not None and element.parent.parent is not None:
            element.parent.title_at = element.title_at

    char_offsets = [0, *accumulate(block_lengths)]
    path_ids: dict[tuple, int] = {}
    for element in elements[1:]:
        # Articles and unnamed containers have generic tags, so distinguish them by position instead.
        path_segment = (
            element.start
            if element.is_bare or element.tag == "article"
            else element.names
        )
        element.path = path_ids.setdefault(
            (element.parent.path, element.tag, path_segment), len(path_ids) + 1
        )
        element.article = (
            element if element.tag == "article" else element.parent.article
        )
        markers = _BOILERPLATE_WORDS.intersection((element.tag, *element.names)) - (
            {"header"} if element.article else set()
        )
        # A form or unclosed menu that encloses the whole page is a wrapper, not boilerplate, regardless of its name.
        has_landmark = element.holds_main or (
            element.title_at is not None and element.tag not in _BOILERPLATE_TAGS
        )
        is_wrapper = (
            has_landmark
            and 2 * (char_offsets[element.end] - char_offsets[element.start])
            > char_offsets[-1]
        )
        element.in_furniture = element.parent.in_furniture or (
            bool(markers) and not is_wrapper
        )


def _find_scope(leaf: _BlockElement) -> tuple[int, int, bool]:
    """Return the start and end of the block range associated with ``leaf``, and whether it contains a title."""
    container = leaf.article or leaf.parent or leaf
    while (
        container.is_bare
        and container.end - container.start == 1
        and container.parent.parent is not None
    ):
        container = container.parent
    outer_title = (
        container.parent.title_at
        if container.parent is not None and container.title_at is None
        else None
    )
    if (
        outer_title is not None
        and outer_title < container.start
        and leaf.article is None
    ):
        return outer_title, container.end, True
    return container.start, container.end, container.title_at is not None
