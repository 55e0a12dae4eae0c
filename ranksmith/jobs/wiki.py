"""Spark jobs for wiki dumps with one page per line.

Malformed lines are written to ``_quarantine`` in the output directory. In strict mode they fail the job.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, desc, when, xxhash64

from ranksmith.errors import OutputExistsError
from ranksmith.jobs.folders import folder_job
from ranksmith.operators.common.small import create_small_dataframe
from ranksmith.operators.graph.links import (
    LinkGraph,
    build_backlink_lists,
    paginate_backlinks,
    collect_backlinks,
    with_targets,
)
from ranksmith.operators.graph.pagerank import (
    DAMPING_FACTOR,
    DEFAULT_ITERATIONS,
    compute_pagerank,
    rank_flow,
    refreshed_pagerank,
    initial_rank_expr,
)
from ranksmith.operators.graph.pages import parse_lines
from ranksmith.runtime.locations import HadoopPath
from ranksmith.runtime.scratch import checkpoint, clears_checkpoints, measure
from ranksmith.sources.formats import read_page_dump
from ranksmith.sources.keyed_text import write_keyed_text
from ranksmith.sources.quarantine import (
    read_quarantine,
    require_valid_rows,
    quarantine_invalid_rows,
    quarantine_invalid_lines,
)
from ranksmith.sources.text_files import read_lines
from ranksmith.sources.versioned import VersionedTable

_log = logging.getLogger(__name__)

_SOURCES_PER_LINE = 200_000
_FINGERPRINT_SCHEMA = "links bigint, n_pages bigint, damping double"


def store_pages(
    lines: DataFrame, output: str, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Parse dump lines into a Parquet table of titles and bodies. Return the table and the quarantined rows."""
    spark = lines.sparkSession
    with folder_job(spark, output) as staging:
        pages = quarantine_invalid_rows(
            parse_lines(lines), lines.columns, staging, strict
        ).drop("line")
        pages.write.mode("append").parquet(str(staging))
    return spark.read.parquet(output), read_quarantine(spark, output)


def ingest_pages(
    spark: SparkSession, source: str, output: str, strict: bool = False
) -> DataFrame:
    """Load dump files into a Parquet table ``(file_name, title, body)``."""
    pages, _ = store_pages(read_lines(spark, source), output, strict)
    return pages


@clears_checkpoints
def index_backlinks(
    spark: SparkSession,
    source: str,
    output: str,
    strict: bool = False,
    page_size: int | None = None,
) -> DataFrame:
    """Write each link target with the sorted pages that link to it, overwriting any existing index.

    A line cannot exceed 2 GB. Set ``page_size`` to split a target into lines of at most that many sources.
    """
    with folder_job(spark, output, replace=True) as staging:
        graph = _read_graph(spark, source, staging, strict)
        if page_size is not None:
            return _write_backlink_pages(graph, str(staging), page_size)
        index = checkpoint(collect_backlinks(build_backlink_lists(graph)))
        write_keyed_text(index, str(staging), ["dst"], "sources")
        return index


@clears_checkpoints
def rank_pages(
    spark: SparkSession,
    source: str,
    output: str,
    steps: int = DEFAULT_ITERATIONS,
    damping: float = DAMPING_FACTOR,
    strict: bool = False,
) -> DataFrame:
    """Compute PageRank for a wiki and write ``node<TAB>rank`` lines in descending rank order.

    The backlink index and the page count are written alongside the ranks, in ``_backlinks`` and
    ``_page_count``. All three come from a single scan of the dump. The index is paginated at
    200,000 sources per line, so that a heavily linked target cannot stall the job.
    """
    with folder_job(spark, output) as staging:
        graph = _read_graph(spark, source, staging, strict)
        _write_backlink_pages(graph, f"{staging}/_backlinks", _SOURCES_PER_LINE)
        create_small_dataframe(
            spark, [(f"n_pages\t{graph.n_pages}",)], "line string"
        ).write.text(f"{staging}/_page_count")
        return _write_ranks(compute_pagerank(graph, steps, damping), staging)


@dataclass(frozen=True)
class PageRankRun:
    """The result of one call to :func:`rank_resumably`."""

    first_step: int
    """The saved step that the run resumed from, or 0 if it started from scratch."""

    last_step: int
    ranks: DataFrame
    resumed_ranks: DataFrame | None

    leftover_steps: list[int]
    """Intermediate steps saved by previous runs. They are no longer needed, and cleanup is left to the user."""


@clears_checkpoints
def rank_resumably(
    lines: DataFrame,
    work: str,
    steps: int = DEFAULT_ITERATIONS,
    stop_after: int | None = None,
    save_every: int = 4,
    damping: float = DAMPING_FACTOR,
    strict: bool = False,
) -> PageRankRun:
    """Run PageRank, saving snapshots so that a later run with the same ``work`` directory can resume.

    Ranks are saved under their step number every ``save_every`` steps and at the end. Partially
    written snapshots are ignored. A run deletes each of its own snapshots after committing the next.
    The first run writes the quarantined rows and a fingerprint of the links and damping factor to
    ``input`` in the work directory. A run with a different fingerprint raises ``OutputExistsError``.
    """
    snapshots = VersionedTable(lines.sparkSession, work)
    graph = _load_and_verify_graph(lines, f"{work}/input", damping, strict)
    first_step = snapshots.latest() or 0
    if first_step > steps:
        raise OutputExistsError(f"{work} has already gone on to step {first_step}")
    resumed_ranks = snapshots.read() if first_step else None
    last_step = max(first_step, steps if stop_after is None else min(steps, stop_after))
    if first_step < last_step:
        with rank_flow(graph.edges, damping=damping) as flow:
            for completed_steps in range(first_step, last_step, save_every):
                ranks = (
                    flow.resume(snapshots.read())
                    if completed_steps
                    else flow.start(initial_rank_expr(graph.n_pages))
                )
                step = min(completed_steps + save_every, last_step)
                snapshots.commit(
                    flow.keys.named(flow.steps(ranks, step - completed_steps)), step
                )
                snapshots.discard_own(before=step)
    return PageRankRun(
        first_step,
        last_step,
        snapshots.read(),
        resumed_ranks,
        snapshots.versions(before=last_step),
    )


def rank_pages_resumably(
    spark: SparkSession,
    source: str,
    work: str,
    steps: int = DEFAULT_ITERATIONS,
    stop_after: int | None = None,
    damping: float = DAMPING_FACTOR,
    strict: bool = False,
) -> DataFrame:
    """Compute PageRank for a wiki, saving progress in ``work`` and resuming from the latest snapshot there.

    After the final step, ``node<TAB>rank`` lines are written to ``<work>/ranks-<steps>`` in descending rank order.
    """
    run = rank_resumably(
        read_lines(spark, source),
        work,
        steps,
        stop_after,
        damping=damping,
        strict=strict,
    )
    output = f"{work}/ranks-{steps}"
    if run.last_step == steps and not HadoopPath(spark, output).is_finished():
        with folder_job(spark, output) as staging:
            _write_ranks(run.ranks, staging)
    if run.leftover_steps:
        _log.warning(
            "%s still holds steps %s of earlier runs, which can be removed",
            work,
            run.leftover_steps,
        )
    return run.ranks


@clears_checkpoints
def refresh_ranks(
    stored: VersionedTable, links: DataFrame, steps: int = DEFAULT_ITERATIONS
) -> DataFrame:
    """Warm-start PageRank on the current ``links`` from the stored ranks, and commit the result as a new version.

    Readers see the old ranks until the new ones are complete. Returns ``(node, old_rank, new_rank)``.
    """
    old_ranks = stored.read()
    stored.commit(refreshed_pagerank(measure(links), old_ranks, steps))
    return old_ranks.toDF("node", "old_rank").join(
        stored.read().toDF("node", "new_rank"), "node", "full"
    )


def _load_and_verify_graph(
    lines: DataFrame, fingerprint_path: str, damping: float, strict: bool
) -> LinkGraph:
    """Build the link graph from ``lines``. Write its fingerprint on the first run and verify it on later runs."""
    spark = lines.sparkSession
    is_valid = col("problem").isNull()
    parsed = checkpoint(
        with_targets(parse_lines(lines)).withColumn(
            "line", when(~is_valid, col("line"))
        )
    )
    if strict:
        require_valid_rows(parsed, lines.columns)
    graph = LinkGraph.from_targets(parsed.filter(is_valid))
    links_hash = graph.links.frame.agg(bit_xor(xxhash64("*"))).first()[0]
    fingerprint = (links_hash, graph.n_pages, damping)
    if not HadoopPath(spark, fingerprint_path).is_finished():
        with folder_job(spark, fingerprint_path) as staging:
            quarantine_invalid_rows(parsed, lines.columns, staging)
            create_small_dataframe(
                spark, [fingerprint], _FINGERPRINT_SCHEMA
            ).write.mode("append").parquet(str(staging))
    elif (
        tuple(spark.read.schema(_FINGERPRINT_SCHEMA).parquet(fingerprint_path).first())
        != fingerprint
    ):
        raise OutputExistsError(
            f"{fingerprint_path} shows that the work folder belongs to other input or another damping"
        )
    return graph


def _write_ranks(ranks: DataFrame, output_dir: HadoopPath) -> DataFrame:
    write_keyed_text(
        ranks, str(output_dir), ["node"], "page_rank", order=[desc("page_rank"), "node"]
    )
    return ranks


def _write_backlink_pages(graph: LinkGraph, path: str, page_size: int) -> DataFrame:
    pages = checkpoint(paginate_backlinks(graph, page_size, repeats=True))
    write_keyed_text(pages, path, ["dst"], "sources", order=["dst", "page_no"])
    return pages


def _read_graph(
    spark: SparkSession, source: str, staging: HadoopPath, strict: bool
) -> LinkGraph:
    parsed = with_targets(read_page_dump(spark, source))
    return LinkGraph.from_targets(quarantine_invalid_lines(parsed, staging, strict))
