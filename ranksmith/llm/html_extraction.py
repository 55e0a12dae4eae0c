"""The main text of web pages, chosen by tag-path ratios.

An article's paragraphs share a tag path, are long and are rich in punctuation; menus and notices
are not. A parser turns each page into paths with their blocks, and array expressions weigh the
paths within the page's own row, so no text is shuffled.
"""

from __future__ import annotations

from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_max,
    arrow_udf,
    col,
    concat,
    flatten,
    lit,
    regexp_count,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ranksmith.llm.expressions import bind, total
from ranksmith.llm.frames import pack_row, unpack_row
from ranksmith.llm.html_outline import OUTLINE_TYPE, build_outline
from ranksmith.operators.common.columns import with_columns_evaluated_once

# How much more a path weighs inside an article element, and again under a title.
_LANDMARK_WEIGHT = 4.0

# A path with more of its text in links is a menu, wherever it stands.
_MAX_LINK_DENSITY = 0.8

_PAGE_BATCH_SIZE = 64


def extract_main_text(
    pages: DataFrame, threshold: float = 0.6, trust_markup: bool = True
) -> DataFrame:
    """Add the main ``text`` of each row's ``html``, and its length in code points as ``n_chars``.

    Aggregate  each path's length and punctuation, both in all and per block.
    Fuse       the four into their geometric mean, less the share of text in links.
    Smooth     over the tree: a path takes the score of a stronger one within whose scope it lies,
               which keeps the article's headings, lists and quotations.
    Threshold  at that share of the page's best score.

    With ``trust_markup``, paths inside an article or under a title weigh more, and those marked as
    menus, adverts, comments and the like weigh nothing. Without it the ratios alone decide.

    The blocks of the chosen paths are joined in page order by one space, with character references
    decoded and white space collapsed. Null, empty and textless pages give an empty text, and broken
    markup is read as far as it goes. Equally strong paths are all kept. Each row is handled alone,
    and columns with the names of added ones are replaced.
    """
    outlined = pack_row(pages, _parse_outline("html").alias("paths"))
    scored = transform(
        "paths", lambda path: path.withField("score", _score_path(path, trust_markup))
    )
    chosen = bind(scored, lambda paths: _select_content_paths(paths, threshold))
    text = array_join(sort_array(flatten(chosen["blocks"]))["text"], " ")
    extracted = with_columns_evaluated_once(outlined, text=text)
    return unpack_row(extracted, "text", F.length("text").cast("long").alias("n_chars"))


def _score_path(path: Column, trust_markup: bool) -> Column:
    def fuse(sums: Column) -> Column:
        length = sums["length"]
        marks = sums["marks"]
        blocks = size(path["blocks"])
        ratios = F.pow(
            length * (length / blocks) * (1 + marks) * (1 + marks / blocks), 0.25
        )
        linked = when(path["is_heading"], 0.0).otherwise(path["link_chars"] / length)
        return when(linked <= _MAX_LINK_DENSITY, ratios * (1 - linked)).otherwise(0.0)

    length = total(path["blocks"], lambda block: F.length(block["text"]))
    marks = total(
        path["blocks"], lambda block: regexp_count(block["text"], lit(r"\p{P}"))
    )
    score = bind(struct(length.alias("length"), marks.alias("marks")), fuse)
    if not trust_markup:
        return score
    landmarks = path["in_article"].cast("int") + path["has_title"].cast("int")
    return when(path["in_furniture"], 0.0).otherwise(
        score * F.pow(_LANDMARK_WEIGHT, landmarks)
    )


def _select_content_paths(paths: Column, threshold: float) -> Column:
    """The paths whose smoothed score reaches the bar. Only a path that does so alone can lift another to it."""

    def within_scopes(strong: Column) -> Column:
        started, ended = (
            _rank_among_bounds(paths, strong[bound])
            for bound in ("scope_start", "scope_end")
        )
        is_inside = zip_with(started, ended, lambda starts, ends: starts > ends)
        return bind(
            is_inside,
            lambda inside: F.filter(
                paths, lambda path, at: inside[at] & (path["score"] > 0)
            ),
        )

    def reaching(bar: Column) -> Column:
        return F.filter(paths, lambda path: path["score"] >= bar)

    return bind(bind(threshold * array_max(paths["score"]), reaching), within_scopes)


def _rank_among_bounds(paths: Column, bounds: Column) -> Column:
    """Where each of the ``paths``, which are in page order, stands once their first blocks are sorted among ``bounds``.

    A path lies within a scope if it stands later among the scopes' starts than among their ends.
    Two sorts thus do the work of testing every path against every scope.
    """
    even = transform(bounds, lambda bound: 2 * bound)
    odd = transform(paths, lambda path: 2 * path["blocks"][0]["position"] + 1)
    return array_compact(
        transform(
            sort_array(concat(even, odd)), lambda mark, at: when(mark % 2 == 1, at)
        )
    )


def _parse_outline(html: str) -> Column:
    kind = DataType.fromDDL(OUTLINE_TYPE)
    arrow_kind = to_arrow_type(kind)

    def outlines(pages: pa.Array) -> pa.Array:
        runs = batched(
            (build_outline(page.as_py()) for page in pages), _PAGE_BATCH_SIZE
        )
        return pa.chunked_array(
            (pa.array(run, arrow_kind) for run in runs), arrow_kind
        ).combine_chunks()

    return arrow_udf(outlines, kind)(col(html).cast("string"))
