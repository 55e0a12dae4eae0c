"""Tests for link degree counts and their shuffle size on synthetic wikis."""

import random

import pytest

from ranksmith.operators.graph.links import (
    count_links,
    compute_link_degrees,
    with_targets,
)
from ranksmith.plans import wiki
from ranksmith.plans.inputs import wiki_pages
from ranksmith.runtime.session import session_settings
from tests.awkward_tables import write_data_folder
from tests.support import assert_same_rows, frame, measure_shuffle_bytes

LINES_SCHEMA = "title string, targets array<string>"


@pytest.mark.parametrize("outgoing", ["n_links", "line_links"])
def test_degrees_handle_duplicate_links_nulls_and_empty_input(spark, outgoing):
    lines = [
        *[("A", ["B", "B", "X", "A"])] * 2,
        ("A", ["X", "C"]),
        ("A", []),
        ("B", ["C", "A", "X"]),
        ("C", []),
        ("D", None),
        ("E", [None, "A"]),
        (None, ["A", "Y"]),
    ]
    expected = [
        ("A", True, 10, 5, 4, 4),
        ("B", True, 3, 4, 3, 1),
        ("C", True, 0, 2, 0, 2),
        ("D", True, 0, 0, 0, 0),
        ("E", True, 1, 0, 1, 0),
        ("X", False, 0, 4, 0, 2),
        ("Y", False, 0, 1, 0, 1),
    ]
    assert_same_rows(
        compute_link_degrees(count_links(frame(spark, LINES_SCHEMA, lines)), outgoing),
        expected,
    )
    assert_same_rows(
        compute_link_degrees(count_links(frame(spark, LINES_SCHEMA, [])), outgoing), []
    )


def test_source_is_not_reshuffled_per_link(spark, tmp_path):
    rng = random.Random(1)
    titles = [f"{rng.getrandbits(80):x}" for _ in range(1500)]
    bodies = [
        " ".join(f"[[{target}]]" for target in rng.sample(titles[:100], 10))
        for _ in titles
    ]
    lines = [
        f"<title>{title}</title><text>{body}</text>"
        for title, body in zip(titles, bodies, strict=True)
    ]
    data_dir = write_data_folder(
        tmp_path, {"wiki_dump": [("dump", *line) for line in enumerate(lines, 1)]}
    )
    conf = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with session_settings(spark, conf):
        bytes_by_pair = measure_shuffle_bytes(
            spark,
            compute_link_degrees(
                count_links(with_targets(wiki_pages(spark, data_dir)))
            ).collect,
        )
        bytes_by_line = measure_shuffle_bytes(
            spark, wiki.link_degrees(spark, data_dir).collect
        )
    assert bytes_by_line < 0.8 * bytes_by_pair
