"""Tests for link extraction, PageRank and graph traversal on hand-built wikis."""

import random

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import length

from ranksmith.errors import ConvergenceError
from ranksmith.operators.common import keys
from ranksmith.operators.graph import pagerank
from ranksmith.operators.graph.components import connected_components
from ranksmith.operators.graph.distance import distance_to_most_linked
from ranksmith.operators.graph.links import (
    LinkGraph,
    build_backlink_lists,
    paginate_backlinks,
    collect_backlinks,
    extract_links,
)
from ranksmith.operators.graph.pages import extract_pages, count_pages, parse_lines
from ranksmith.operators.graph.pointers import resolve_pointer_chains
from ranksmith.operators.graph.reach import estimate_reach
from ranksmith.plans import ranking, wiki, wiki_sql
from tests.support import (
    collect_as_dict,
    assert_same_rows,
    frame,
    collect_rows,
    run_sql,
    watching_checkpoints,
)

# Covers duplicate links, a target without a page, a dangling node (C), an isolated page (D) and an orphan page (E).
SMALL_WIKI = {"A": ["B", "B", "X|x"], "B": ["A", "C"], "C": [], "D": [], "E": ["A"]}
CLOSED_WIKI = {"1": "35", "2": "13", "3": "24", "4": "15", "5": "3"}
SELF_LINKING_WIKI = {
    "0": "2",
    "1": "12",
    "2": "023",
    "3": "34",
    "4": "6",
    "5": "56",
    "6": "346",
}


def build_link_graph(spark, links):
    pages = [
        (str(title), " ".join(f"[[{target}]]" for target in targets))
        for title, targets in links.items()
    ]
    return LinkGraph.from_pages(frame(spark, "title string, body string", pages))


def solve_exact_ranks(edges):
    """Compute exact PageRank for ``(src, dst)`` edges by solving the linear system directly."""
    node_index = {
        node: i for i, node in enumerate({node for edge in edges for node in edge})
    }
    adjacency = np.zeros((len(node_index), len(node_index)))
    for src, dst in edges:
        adjacency[node_index[dst], node_index[src]] += 1
    transition = adjacency / np.maximum(adjacency.sum(axis=0), 1)
    return dict(
        zip(
            node_index,
            np.linalg.solve(
                np.eye(len(node_index)) - 0.85 * transition,
                np.full(len(node_index), 0.15),
            ),
            strict=True,
        )
    )


def compute_reference_reach(edges):
    upstream = {node: {node} for edge in edges for node in edge}
    for _ in range(3):
        previous = {node: set(sources) for node, sources in upstream.items()}
        for src, dst in edges:
            upstream[dst] |= previous[src]
    return {str(node): len(sources) for node, sources in upstream.items()}


def test_parses_pages_and_flags_malformed_lines(spark):
    # The malformed lines are synthetic.
    texts = [
        '<title>\tA </title><text a="1">x</text>',
        "<title>A</title><text>cut",
        "<text>x</text>",
        " \t",
        None,
    ]
    lines = frame(spark, "line string", [(text,) for text in texts])
    expected = [("A", ' a="1">x', None), (None, None, "text"), (None, None, "title")]
    assert_same_rows(parse_lines(lines).drop("line"), expected)
    assert collect_rows(count_pages(extract_pages(lines.union(lines)))) == [(2,)]


def test_extracts_links_without_normalizing_targets(spark):
    pages = frame(
        spark,
        "title string, body string",
        [("T", "[[a|b]] [[]] [[F:x|c [[y]] z]] [[ s ]]" + "[[" * 100_000)],
    )
    assert_same_rows(
        extract_links(pages), [(0, "T", "a|b"), (1, "T", "F:x|c y"), (2, "T", " s ")]
    )


def test_backlinks_list_a_source_once_per_link(spark):
    expected = [
        ("A", 2, "B#####E"),
        ("B", 2, "A#####A"),
        ("C", 1, "B"),
        ("X|x", 1, "A"),
    ]
    assert_same_rows(
        collect_backlinks(build_backlink_lists(build_link_graph(spark, SMALL_WIKI))),
        expected,
    )


@pytest.mark.parametrize(
    ("links", "steps", "expected"),
    [
        (SMALL_WIKI, 1, [0.405, 0.263333333, 0.235, 0.15, 0.206666667]),
        (SMALL_WIKI, 10, [0.449303892, 0.404635245, 0.321803892, 0.15, 0.277317623]),
        (
            CLOSED_WIKI,
            10,
            [0.727160040, 0.701779938, 1.344301153, 0.701779938, 0.737481313],
        ),
        (
            SELF_LINKING_WIKI,
            10,
            [
                0.376599459,
                0.260846876,
                0.805456388,
                1.364427868,
                1.137828409,
                0.260846876,
                1.612747698,
            ],
        ),
    ],
)
def test_pagerank_matches_expected_values(spark, links, steps, expected):
    ranks = sorted(
        collect_rows(pagerank.compute_pagerank(build_link_graph(spark, links), steps))
    )
    assert [rank for _, rank in ranks] == pytest.approx(expected, abs=1e-9)


def test_pagerank_handles_hash_collisions(spark, monkeypatch):
    graph = build_link_graph(spark, SMALL_WIKI)
    expected = collect_rows(pagerank.compute_pagerank(graph, steps=2))
    monkeypatch.setattr(keys, "_hashed", length)
    assert_same_rows(pagerank.compute_pagerank(graph, steps=2), expected)


def test_pagerank_recovers_from_executor_loss(spark, monkeypatch):
    jsc = spark.sparkContext._jsc

    def simulate_executor_loss():
        spark_env = jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in jsc.getPersistentRDDs().keySet().toArray():
            spark_env.blockManager().master().removeRdd(rdd_id, True)

    graph = build_link_graph(spark, CLOSED_WIKI)
    original_step = pagerank.PageRankGraph.step
    monkeypatch.setattr(
        pagerank.PageRankGraph,
        "step",
        lambda *args: simulate_executor_loss() or original_step(*args),
    )
    ranks = pagerank.compute_pagerank(graph)
    simulate_executor_loss()
    assert collect_as_dict(ranks)["3"] == pytest.approx(1.344301153, abs=1e-9)


def test_pagerank_restores_session_conf_and_leaves_cache_empty(spark):
    original_conf = spark.conf.getAll
    pagerank.compute_pagerank(build_link_graph(spark, SMALL_WIKI), steps=1)
    assert spark.conf.getAll == original_conf
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_converged_pagerank_is_within_tolerance_on_chains_and_cycles_with_inlinks(
    spark, any_plans
):
    links = {f"chain{n}": [f"chain{n + 1}"] for n in range(40)} | {
        f"ring{n}": [f"ring{(n + 1) % 7}"] for n in range(7)
    }
    links |= {f"fan{n}": ["ring0", "hub"] for n in range(30)} | {
        "hub": [f"fan{n}" for n in range(25)] + ["hub"] * 2
    }
    expected = solve_exact_ranks(
        [(src, dst) for src, targets in links.items() for dst in targets]
    )
    ranks = pagerank.compute_converged_pagerank(
        build_link_graph(spark, links | {"alone": []})
    )
    assert collect_as_dict(ranks) == pytest.approx(expected, rel=0.001)


def test_converged_pagerank_matches_exact_solution_on_dump(spark, data_dir):
    expected = solve_exact_ranks(
        [row[-2:] for row in run_sql(data_dir, wiki_sql.LINKS)[1]]
    )
    assert collect_as_dict(
        ranking.pagerank_converged(spark, data_dir)
    ) == pytest.approx(expected, rel=0.001)


def test_pagerank_raises_when_not_converged(spark):
    with pytest.raises(ConvergenceError):
        pagerank.compute_converged_pagerank(
            build_link_graph(spark, CLOSED_WIKI), tolerance=1e-12, max_steps=10
        )


def test_resolves_long_pointer_chains_and_returns_null_for_cycles(spark):
    pointers = [(n, n + 1) for n in range(300)] + [
        (-1, -2),
        (-2, -3),
        (-3, -2),
        (-9, -9),
    ]
    expected = [(n, 300, 300 - n) for n in range(300)] + [
        (n, None, None) for n in (-1, -2, -3, -9)
    ]
    assert_same_rows(
        resolve_pointer_chains(frame(spark, "node int, to int", pointers)), expected
    )


def test_long_chain_is_one_connected_component(spark):
    links = {f"c{n:03}": [f"c{n + 1:03}"] for n in range(400)} | {
        "x": ["y", "x"],
        "z": ["y"],
        "alone": [],
    }
    expected = (
        [(f"c{n:03}", "c000", 401) for n in range(401)]
        + [(n, "x", 3) for n in "xyz"]
        + [("alone", "alone", 1)]
    )
    assert_same_rows(connected_components(build_link_graph(spark, links)), expected)


def test_distances_match_bfs_on_long_chains_with_branches_and_cycles(spark, any_plans):
    links = {n: [n - 1] for n in range(1, 1500)} | {
        "fan": [0] * 5,
        700: [699, 650],
        900: [899, 901, "r1"],
    }
    links |= {n: [n - 1, n + 1] for n in range(1000, 2500)} | {2500: [2499]}
    links |= {"r1": ["r2"], "r2": ["r1"], "lost": ["r1", "nowhere"]}
    expected, frontier = {"0": 0}, {"0"}
    while frontier:
        distance = max(expected.values()) + 1
        frontier = {
            str(src)
            for src, targets in links.items()
            if frontier & set(map(str, targets))
        } - set(expected)
        expected |= dict.fromkeys(frontier, distance)
    expected |= dict.fromkeys(["r1", "r2", "lost", "nowhere"])
    assert (
        collect_as_dict(
            distance_to_most_linked(build_link_graph(spark, links))
            .filter("goal = '0'")
            .drop("goal")
        )
        == expected
    )


def test_reach_estimates_are_within_tolerance(spark):
    rng = random.Random(4)
    links = {
        n: [
            rng.choice([0, n, rng.randrange(3000), rng.randrange(3000)])
            for _ in range(4)
        ]
        for n in range(2500)
    }
    expected = compute_reference_reach(
        [(src, dst) for src, targets in links.items() for dst in targets]
    )
    assert collect_as_dict(
        estimate_reach(build_link_graph(spark, links | {"alone": []}))
    ) == pytest.approx(expected, rel=0.1)


def test_reach_estimates_are_within_tolerance_on_dump(spark, data_dir):
    expected = compute_reference_reach(
        [row[-2:] for row in run_sql(data_dir, wiki_sql.LINKS)[1]]
    )
    assert collect_as_dict(wiki.approx_link_reach(spark, data_dir)) == pytest.approx(
        expected, rel=0.1
    )


def test_reach_is_exact_for_small_cardinalities(spark, any_plans):
    links = {n: [n + 1, n + 1, n] for n in range(5)} | {
        "hub": [f"leaf{n}" for n in range(20)]
    }
    expected = (
        {str(n): min(n + 1, 4) for n in range(6)}
        | {f"leaf{n}": 2 for n in range(20)}
        | {"hub": 1}
    )
    assert collect_as_dict(estimate_reach(build_link_graph(spark, links))) == expected


@pytest.mark.parametrize("query", [ranking.pagerank_converged, wiki.approx_link_reach])
def test_empty_dump_returns_no_rows(spark, empty_dir, query):
    assert collect_rows(query(spark, empty_dir)) == []


def test_handles_graph_without_edges(spark):
    graph = build_link_graph(spark, {"A": [], "B": []})
    assert collect_rows(pagerank.compute_iteration_metrics(graph)) == []
    assert_same_rows(
        pagerank.compute_normalized_pagerank(graph), [("A", 0.5), ("B", 0.5)]
    )
    assert_same_rows(
        distance_to_most_linked(graph), [("A", None, None), ("B", None, None)]
    )


def test_distances_on_deep_layered_graph_need_far_fewer_checkpoints_than_levels(spark):
    links = {
        f"{side}{level}": [f"l{level - 1}", f"r{level - 1}"]
        for level in range(2, 2001)
        for side in "lr"
    }
    links |= {"l1": ["goal"] * 3, "r1": ["goal"]}
    checkpoint_plans = []
    with watching_checkpoints(checkpoint_plans.append):
        distances = collect_as_dict(
            distance_to_most_linked(build_link_graph(spark, links)).drop("goal")
        )
    assert distances == {node: int(node[1:]) for node in links} | {"goal": 0}
    assert len(checkpoint_plans) < 30


def test_paginates_backlinks(spark, any_plans):
    graph = build_link_graph(
        spark, {source: ["hub"] for source in "edcb"} | {"a": ["hub", "hub", "other"]}
    )
    expected = [
        ("hub", 1, 2, "a#####b"),
        ("hub", 2, 2, "c#####d"),
        ("hub", 3, 1, "e"),
        ("other", 1, 1, "a"),
    ]
    assert_same_rows(paginate_backlinks(graph, page_size=2), expected)


def test_malformed_page_raises_in_error_mode(spark):
    lines = frame(
        spark,
        "line string",
        [("<title>A</title><text>x</text>",), (" ",), (None,), ("<title>B</title>",)],
    )
    assert collect_rows(
        extract_pages(lines.limit(3), on_malformed="error")
    ) == collect_rows(extract_pages(lines))
    with pytest.raises(SparkRuntimeException, match="lacks its text: <title>B"):
        extract_pages(lines, on_malformed="error").count()
