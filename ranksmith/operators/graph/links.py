"""The link table of a wiki, and the backlink indexes and node degrees derived from it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    floor,
    greatest,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    repeat,
    sort_array,
    struct,
    when,
)

from ranksmith.functions.text import LIST_SEPARATOR
from ranksmith.functions.wiki import extract_link_targets
from ranksmith.operators.common.ordering import (
    OrderedLists,
    concat_in_order,
    with_exclusive_running_total,
)
from ranksmith.runtime.scratch import MaterializedTable, measure


def with_targets(pages: DataFrame) -> DataFrame:
    """Replace ``body`` with ``targets``, the array of its link targets, which is much smaller to store."""
    return pages.withColumn("targets", extract_link_targets("body")).drop("body")


def extract_links(pages: DataFrame) -> DataFrame:
    """Explode pages to one row per link, replacing ``title`` and ``body`` with 0-based ``pos``, ``src`` and ``dst``."""
    passthrough_cols = [
        column for column in pages.columns if column not in ("title", "body")
    ]
    links = pages.select(
        *passthrough_cols,
        "title",
        posexplode(extract_link_targets("body")).alias("pos", "dst"),
    )
    return links.select(*passthrough_cols, "pos", col("title").alias("src"), "dst")


def count_links(pages: DataFrame) -> DataFrame:
    """Aggregate ``(title, targets)`` into ``(src, dst, n_links, n_lines, line_links)``, one row per distinct pair.

    A line without links produces a null ``dst``, so every title is kept. ``n_lines`` counts each
    line on the row of its first link, so it sums to the number of page lines. ``line_links`` counts
    all links of those lines, so it has the same total as ``n_links`` for each ``src``.
    """
    pages_with_size = pages.withColumn("size", array_size(array_compact("targets")))
    links = pages_with_size.select(
        col("title").alias("src"),
        "size",
        posexplode_outer("targets").alias("pos", "dst"),
    )
    is_first = coalesce("pos", lit(0)) == 0
    return links.groupBy("src", "dst").agg(
        count("dst").alias("n_links"),
        count_if(is_first).alias("n_lines"),
        F.sum(coalesce(when(is_first, col("size")), lit(0))).alias("line_links"),
    )


@dataclass(frozen=True)
class LinkGraph:
    """A wiki's link graph, stored as a materialized link table."""

    links: MaterializedTable
    """``(src, dst, n_links)``, with a null ``dst`` for a line without links."""

    n_pages: int
    """The number of page lines."""

    @classmethod
    def from_pages(cls, pages: DataFrame) -> LinkGraph:
        return cls.from_targets(with_targets(pages))

    @classmethod
    def from_targets(cls, pages: DataFrame) -> LinkGraph:
        materialized = measure(
            count_links(pages).drop("line_links"), n_pages=F.sum("n_lines")
        )
        return cls(
            materialized.view(lambda links: links.drop("n_lines")),
            materialized.totals["n_pages"] or 0,
        )

    @property
    def edges(self) -> MaterializedTable:
        return self.links.view(lambda links: links.filter(col("dst").isNotNull()))

    def nodes(self) -> DataFrame:
        """Return :func:`compute_link_degrees` for every title and target."""
        return compute_link_degrees(self.links.frame)


def compute_link_degrees(links: DataFrame, outgoing: str = "n_links") -> DataFrame:
    """Return ``(node, has_page, out_links, in_links, out_targets, in_sources)`` for every link endpoint.

    ``outgoing`` names a column that sums to each source's link count. A source's distinct target count is that sum
    minus its duplicates, so a pair need not be shuffled to its source if it occurs once and that column is 0.
    With ``line_links`` from :func:`count_links`, a source is therefore shuffled about once per line, not per link.
    """
    is_outgoing = col("outward")
    n_links = col("n_links")
    n_outgoing = col("sent")
    affects_source = (col(outgoing) > 0) | (n_links != 1)
    endpoints = array(
        struct(
            when(affects_source, col("src")).alias("node"), lit(True).alias("outward")
        ),
        struct(col("dst").alias("node"), lit(False).alias("outward")),
    )
    n_duplicates = greatest(n_links - 1, lit(0))
    return (
        links.select(inline(endpoints), "n_links", col(outgoing).alias("sent"))
        .filter(col("node").isNotNull())
        .groupBy("node")
        .agg(
            bool_or(is_outgoing).alias("has_page"),
            F.sum(when(is_outgoing, n_outgoing).otherwise(0)).alias("out_links"),
            F.sum(when(is_outgoing, 0).otherwise(n_links)).alias("in_links"),
            F.sum(when(is_outgoing, n_outgoing - n_duplicates).otherwise(0)).alias(
                "out_targets"
            ),
            count_if(~is_outgoing).alias("in_sources"),
        )
    )


def build_backlink_lists(graph: LinkGraph) -> OrderedLists:
    """Build the sorted list of titles that link to each ``dst``, with one entry per link."""
    return concat_in_order(
        graph.edges,
        "dst",
        ["src"],
        _repeat_source_per_link(),
        col("n_links"),
        LIST_SEPARATOR,
    )


def collect_backlinks(backlink_lists: OrderedLists) -> DataFrame:
    """Convert the result of :func:`build_backlink_lists` to ``(dst, n_links, sources)``, one row per target."""
    return backlink_lists.rows().toDF("dst", "n_links", "sources")


def paginate_backlinks(
    graph: LinkGraph, page_size: int = 500, repeats: bool = False
) -> DataFrame:
    """Return ``(dst, page_no, n_sources, sources)``: each target's sorted distinct sources, ``page_size`` per row.

    If ``repeats`` is set, a source is listed once per link. Use this format to store and serve the
    index, because row size does not grow with a target's in-degree.
    """
    if graph.edges.rows <= page_size:
        indexed_edges = graph.edges.frame.withColumn("earlier", lit(0))
    else:
        indexed_edges = with_exclusive_running_total(
            graph.edges.frame, "earlier", lit(1), ["dst"], ["src"]
        )
    entry = struct(
        "src", (_repeat_source_per_link() if repeats else col("src")).alias("text")
    )
    return indexed_edges.groupBy(
        "dst", (floor(col("earlier") / page_size) + 1).alias("page_no")
    ).agg(
        count("*").alias("n_sources"),
        array_join(sort_array(collect_list(entry))["text"], LIST_SEPARATOR).alias(
            "sources"
        ),
    )


def _repeat_source_per_link() -> Column:
    return concat(
        "src",
        repeat(concat(lit(LIST_SEPARATOR), "src"), (col("n_links") - 1).cast("int")),
    )
