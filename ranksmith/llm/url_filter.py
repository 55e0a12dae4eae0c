"""Allow or block pages by URL, using a matching rule if there is one and the host link graph otherwise.

Trust propagates forward along links from allowed pages, since good sites seldom link to bad ones. Distrust
propagates backward from blocked pages, since a site controls its outbound links but not its inbound links.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from ranksmith.llm.expressions import null_to_empty
from ranksmith.llm.frames import pack_row, store, unpack_row
from ranksmith.operators.common.joins import HotKeys, lookup_join
from ranksmith.runtime.scratch import (
    IterationCheckpoints,
    MaterializedTable,
    clears_checkpoints,
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_HREF_PATTERN = r"""(?i)<a(?=\s)[^<>]*?\shref\s*+=\s*+["']?\s*+([^\s"'<>]+)"""
_HAS_HOST_PATTERN = r"\A(?:[A-Za-z][A-Za-z0-9+.-]*:)?//"

_STEPS_PER_CHECKPOINT = 4
_NODE_KEY = ["walk", "host"]


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``. ``host`` must be lowercase."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Return ``(url, target)`` for every anchor in the ``html`` of ``pages``. Targets are not resolved or normalised."""
    return pages.select(
        "url",
        explode(regexp_extract_all("html", lit(_HREF_PATTERN), 1)).alias("target"),
    )


@clears_checkpoints
def filter_urls(
    pages: DataFrame,
    links: DataFrame,
    rules: Sequence[UrlRule],
    threshold: float = 0.5,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the host's ``trust`` and ``distrust`` to rows with a ``url``.

    The longest matching rule determines the verdict, and block rules win ties. Pages that match no
    rule are blocked if their host's distrust exceeds its trust by at least ``threshold``. A host's
    trust and distrust seeds are the fractions of its known URLs that the rules allow and block,
    respectively. ``links`` is the output of :func:`extract_page_links`; only cross-host links are used.

    A URL that is null or lacks ``://`` has an empty host and path, matches no rule and is allowed.
    Duplicate rows are preserved, and existing columns with the same names as the added ones are replaced.
    """
    matched_pages = pack_row(pages, *_match_url_rules(col("url"), rules))
    matched_links = links.filter(col("target").rlike(_HAS_HOST_PATTERN)).select(
        _extract_host(col("url")).alias("src"),
        *_match_url_rules(concat(lit(":"), "target"), rules),
    )
    is_cross_host = (
        (col("src") != col("host")) & (col("src") != "") & (col("host") != "")
    )
    link_counts = store(
        _count_verdicts(matched_links.filter(is_cross_host), "src", "host")
    )
    seeds = (
        _count_verdicts(matched_pages, "host")
        .unionByName(link_counts.frame.drop("src"))
        .groupBy("host")
        .agg(
            (F.sum("allowed") / F.sum("n")).alias("trust"),
            (F.sum("blocked") / F.sum("n")).alias("distrust"),
        )
    )
    edges = link_counts.frame.select(
        "src", col("host").alias("dst"), col("n").alias("weight")
    )
    scores = store(propagate_trust(edges, seeds, damping, tolerance))

    trust, distrust = (coalesce(walk, lit(0.0)) for walk in ("trust", "distrust"))
    link_verdict = when(distrust - trust >= threshold, "block").otherwise("allow")
    return unpack_row(
        lookup_join(matched_pages, scores, "host", "left"),
        "host",
        "path",
        col("fit.rule"),
        coalesce("fit.verdict", link_verdict).alias("verdict"),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )


def propagate_trust(
    edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute ``(host, trust, distrust)`` by personalised PageRank from ``seeds``, which has the same columns.

    A host's score is its seed weight plus ``damping`` times its incoming contributions over ``edges``
    ``(src, dst, weight)``. Scores are therefore measured in units of seed weight, so a threshold on
    them is independent of graph size. Hosts that neither random walk reaches are omitted.

    Both walks are computed in the same joins, iterating until no score changes by more than ``tolerance``
    (relative for scores above 1). Each step scales the error by ``damping``, which guarantees convergence.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "damping must be at least 0 and below 1, and the tolerance positive"
        )
    transitions = _compute_transition_weights(edges)
    restart = store(
        seeds.unpivot("host", ["trust", "distrust"], "walk", "score").filter(
            col("score") > 0
        )
    ).frame
    hot_keys = HotKeys.find(transitions, _NODE_KEY)
    salted_transitions = hot_keys.scatter(transitions.frame)

    def compute_contributions(scores: DataFrame) -> DataFrame:
        contribution = (damping * col("share") * col("score")).alias("score")
        return (
            hot_keys.join(salted_transitions, scores)
            .select("walk", col("to").alias("host"), contribution)
            .unionByName(restart)
        )

    checkpoints = IterationCheckpoints()
    score_sum = F.sum("score").alias("score")
    delta = F.abs(col("score") - coalesce("before", lit(0.0))) / greatest(
        "score", lit(1.0)
    )
    scores, max_delta = restart.withColumn(
        "score", col("score") / (1 - damping)
    ), float("inf")
    while max_delta > tolerance:
        previous_scores = scores.withColumnRenamed("score", "before")
        for _ in range(_STEPS_PER_CHECKPOINT - 1):
            scores = compute_contributions(scores).groupBy(*_NODE_KEY).agg(score_sum)
        combined = compute_contributions(scores).unionByName(
            previous_scores, allowMissingColumns=True
        )
        comparison = combined.groupBy(*_NODE_KEY).agg(
            score_sum, F.sum("before").alias("before")
        )
        state = store(comparison, checkpoints.save, moved=F.max(delta))
        scores, max_delta = state.frame.drop("before"), state.totals["moved"] or 0
    walk_scores = [
        F.sum(when(col("walk") == walk, col("score")).otherwise(0.0))
        for walk in ("trust", "distrust")
    ]
    # Round so that floating-point summation order cannot flip a verdict at the threshold.
    return (
        scores.groupBy("host")
        .agg(*(F.round(value, 9) for value in walk_scores))
        .toDF("host", "trust", "distrust")
    )


def _compute_transition_weights(edges: DataFrame) -> MaterializedTable:
    """Return ``(walk, host, to, share)``, where ``share`` is the fraction of a host's score sent to each neighbour."""
    directed_edges = edges.filter(col("weight") > 0).selectExpr(
        "stack(2, 'trust', src, dst, 'distrust', dst, src) AS (walk, host, `to`)",
        "weight",
    )
    out_weights = store(
        directed_edges.groupBy(*_NODE_KEY).agg(F.sum("weight").alias("total"))
    )
    share = (col("weight") / col("total")).alias("share")
    return store(
        lookup_join(directed_edges, out_weights, _NODE_KEY).select(
            *_NODE_KEY, "to", share
        )
    )


def _count_verdicts(matched_urls: DataFrame, *keys: str) -> DataFrame:
    verdict = col("fit.verdict")
    return matched_urls.groupBy(*keys).agg(
        count("*").alias("n"),
        count_if(verdict == "allow").alias("allowed"),
        count_if(verdict == "block").alias("blocked"),
    )


def _extract_host(url: Column) -> Column:
    return translate(
        regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def _match_url_rules(url: Column, rules: Sequence[UrlRule]) -> list[Column]:
    """Return ``host``, ``path`` and a ``fit`` struct with the name and verdict of the highest-priority matching rule."""
    host = _extract_host(url)
    path = regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)
    matches = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name),
        )
    ]
    no_match = lit(None).cast("struct<rule: string, verdict: string>")
    return [
        host.alias("host"),
        path.alias("path"),
        coalesce(*matches, no_match).alias("fit"),
    ]
