import random

import numpy as np
import pytest

from ranksmith.llm.queries import URL_RULES, url_verdicts
from ranksmith.llm.url_filter import (
    UrlRule,
    filter_urls,
    extract_page_links,
    propagate_trust,
)
from tests.llm.support import (
    collect_records,
    read_table_records,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, frame, collect_rows

# All hosts are made up for the tests.
PAGES_SCHEMA = "page_id bigint, url string, html string"


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = {
        "HTTP://A.Example.NET/en/x?y#z": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/x": ("example.net", "/EN/x", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://planet/a#b": ("planet", "/a", None, "allow"),
        "x://É.org/fr/://y": ("É.org", "/fr/://y", "org/fr/", "allow"),
        "http://tie.test/": ("tie.test", "/", "tie.test/", "block"),
        "example.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls = [*cases, "http://example.net?/en/"]
    pages = add_conflicting_columns(
        frame(spark, PAGES_SCHEMA, [(None, url, None) for url in urls]), "host", "fit"
    )
    rules = [*URL_RULES, UrlRule("allow", "tie.test"), UrlRule("block", "tie.test")]
    result = filter_urls(pages, extract_page_links(pages), rules, damping=0.1)
    assert_same_rows(
        result.select("url", "host", "path", "rule", "verdict"),
        [(url, *cases[url]) for url in urls],
    )
    assert result.first()["fit"] == "own"


def test_extracts_links_with_any_href_quoting(spark):
    html = """<A class=x HREF = 'http://a.test/1'> <a href=//b.test> <a data-href="no"> <abbr href=no> <a href="/c">"""
    links = extract_page_links(
        frame(
            spark,
            PAGES_SCHEMA,
            [(1, "u", html + "<a " * 50_000 + "href=" + " " * 500_000)],
        )
    )
    assert [target for _, target in collect_rows(links)] == [
        "http://a.test/1",
        "//b.test",
        "/c",
    ]


def test_distrust_propagates_to_hosts_linking_to_blocked_host_unless_trusted(spark):
    outlinks = {
        "good": ["vouched"],
        "vouched": ["bad"],
        "farm": ["bad"] * 9,
        "feeder": ["farm"],
        "bad": ["victim"],
    }
    rows = [
        (
            0,
            f"http://{host}.test/",
            "".join(
                f'<a href="https://{target}.test/">'
                for target in outlinks.get(host, [])
            ),
        )
        for host in [*outlinks, "victim"]
    ]
    pages = frame(spark, PAGES_SCHEMA, rows)
    result = filter_urls(
        pages,
        extract_page_links(pages),
        [UrlRule("allow", "good.test"), UrlRule("block", "bad.test")],
    )
    blocked_hosts = {
        row["host"] for row in collect_records(result) if row["verdict"] == "block"
    }
    assert blocked_hosts == {"bad.test", "farm.test", "feeder.test"}


def test_scores_match_exact_solution_with_hot_host(spark, large_scale_plans):
    rng = random.Random(2)
    num_hosts = 20
    damping = 0.5
    weights = np.zeros((num_hosts, num_hosts))
    for host in range(1, num_hosts):
        weights[host, 0], weights[rng.randrange(num_hosts), host] = 1, rng.randint(1, 5)
    seeds = np.zeros((num_hosts, 2))
    seeds[3, 0], seeds[5, 0], seeds[0, 1] = 1, 0.5, 1
    links = [
        (str(src), str(dst), weights[src, dst]) for src, dst in np.argwhere(weights)
    ]
    edges = frame(spark, "src string, dst string, weight double", links)
    seeds_df = frame(
        spark,
        "host string, trust double, distrust double",
        [(str(i), *seeds[i]) for i in range(num_hosts)],
    )
    actual = np.zeros_like(seeds)
    for host, *scores in collect_rows(propagate_trust(edges, seeds_df, damping)):
        actual[int(host)] = scores
    for score_index, adjacency in enumerate([weights, weights.T]):
        transition_matrix = adjacency / np.maximum(
            adjacency.sum(axis=1, keepdims=True), 1
        )
        expected = np.linalg.solve(
            np.eye(num_hosts) - damping * transition_matrix.T, seeds[:, score_index]
        )
        assert actual[:, score_index] == pytest.approx(expected, abs=1e-3)


def test_empty_input_returns_no_verdicts(spark):
    pages = frame(spark, PAGES_SCHEMA, [])
    assert filter_urls(pages, extract_page_links(pages), []).count() == 0


def test_query_returns_a_verdict_for_every_page(spark, corpus_dir):
    verdict_by_rule = {rule.name: rule.verdict for rule in URL_RULES}
    records = collect_records(url_verdicts(spark, corpus_dir))
    pages = read_table_records(corpus_dir, "pages")
    assert sorted(row["page_id"] for row in records) == sorted(
        page["page_id"] for page in pages
    )
    assert {row["rule"] for row in records} == {*verdict_by_rule, None}
    assert all(
        row["verdict"] == verdict_by_rule[row["rule"]] for row in records if row["rule"]
    )
