"""Test named queries against hand-computed results on small synthetic tables."""

import math
from datetime import datetime
from itertools import permutations

import numpy as np
import pytest

from ranksmith.plans import classification, ranking, regression, search, text, wiki
from tests.awkward_tables import write_data_folder
from tests.support import assert_same_rows

LOG2 = math.log10(2)
NOON = datetime(2025, 1, 1, 12)


def make_wiki_dump_rows(pages, *extra_lines):
    lines = [
        *(
            f"<title>{title}</title><text>{body}</text>"
            for title, body in pages.items()
        ),
        *extra_lines,
    ]
    return [("f", line_number, line) for line_number, line in enumerate(lines)]


def make_application_tables(*applications):
    rows = [
        (
            case_id,
            "CERTIFIED" if label else "DENIED",
            None,
            soc,
            None,
            True,
            5.0,
            year,
            None,
            "CA",
        )
        for case_id, label, soc, year in applications
    ]
    return {"applications": rows}


def make_observation_tables(rows):
    return {
        "observations": [
            (observation_id, 0, NOON, float(y), *map(float, x))
            for observation_id, y, x in rows
        ]
    }


def log_loss(odds_x, odds_y):
    return (
        math.log(1 + 1 / odds_x) + math.log(1 + odds_y) + math.log(1 + 1 / odds_y)
    ) / 3


# The link graph is acyclic, so PageRank converges after three iterations: A 0.15, B 0.235 and C 0.39225.
LINK_TABLES = {
    "wiki_dump": make_wiki_dump_rows(
        {"A": "harbor [[B]] [[C]] [[B]]", "B": "[[C]]", "D": "alone"},
        " ",
        "<title>cut off",
    ),
    "saved_queries": [(1, "harbor harbor"), (2, "c")],
}
REDIRECTS = {"R": "S", "S": "Q", "L": "L", "M": "nowhere"}
REDIRECT_TABLES = {
    "wiki_dump": make_wiki_dump_rows(
        {"P": "[[R|label]] [[Q#part]] [[L]] [[M]]", "Q": "end"}
        | {title: f"#REDIRECT [[{target}]]" for title, target in REDIRECTS.items()}
    )
}

# One of the three documents is empty. TF-IDF is 2 log 4 for "a" in the first, and log 2 for "b" in the first two.
TEXTS = ["a " * 10 + "b", "B", None]
TEXT_TABLES = {
    "corpus_lines": [(f"f{doc_id}", 1, line) for doc_id, line in enumerate(TEXTS)],
    "documents": list(enumerate(TEXTS)),
    "saved_queries": [(1, "a b b")],
    "search_log": [
        (1, "B B zzz", NOON, NOON),
        (1, "B B zzz", NOON, NOON),
        (2, "B a", NOON, NOON),
    ],
}

# IDs 1, 3, 9 and 10 fall in the test set; all other IDs below 21 fall in the training set.
APPLICATION_TABLES = make_application_tables(
    (0, 1, "x", 2019),
    (2, 1, "x", 2019),
    (4, 0, "y", 2019),
    (1, 1, "x", 2020),
    (3, 0, "y", 2020),
    (9, 1, "y", 2020),
)
FEATURE_COUNTS = {
    ("bucket", "0"): (1, 2),
    ("bucket", "1"): (0, 0),
    ("bucket", "2"): (0, 0),
    ("state", "CA"): (1, 2),
}
FEATURE_COUNTS |= {("soc", "x"): (0, 2), ("soc", "y"): (1, 0)}

# Positive and negative unit vectors along each axis, so the features are uncorrelated, each with variance 1 / 6.
AXES = [*np.eye(6), *-np.eye(6)]
TRAINING_IDS = [0, 2, 4, 5, 6, 7, 8, 11, 12, 13, 14, 15]

HAND_COMPUTED_CASES = [
    (
        ranking.initial_ranks,
        LINK_TABLES,
        [("A", 1 / 3, 3, "B#####C#####B"), ("B", 1 / 3, 1, "C"), ("D", 1 / 3, 0, "")],
    ),
    (
        ranking.rank_contributions,
        LINK_TABLES,
        [("A", "B", 2, 0.1), ("A", "C", 1, 0.05), ("B", "C", 1, 0.235)],
    ),
    (
        ranking.top_pages,
        LINK_TABLES,
        [(1, "C", 0.39225, False), (2, "B", 0.235, True), (3, "A", 0.15, True)],
    ),
    (
        ranking.pagerank_step_trace,
        LINK_TABLES,
        [
            (1, 1.016667, 0.527778, 0.716667, 0.527778),
            (2, 0.865556, 0.480556, 0.151111, 0.480556),
            (3, 0.77725, 0.39225, 0.0883056, 0.39225),
            *((step, 0.77725, 0.39225, 0.0, 0.39225) for step in range(4, 11)),
        ],
    ),
    # Each HITS iteration maps the hub scores (a, b) to (5a + b, a + b).
    (
        ranking.hubs_and_authorities,
        LINK_TABLES,
        [
            ("A", 17711 / 21892, 0.0),
            ("B", 4181 / 21892, 13530 / 21892),
            ("C", 0.0, 8362 / 21892),
        ],
    ),
    (
        ranking.query_biased_pagerank,
        LINK_TABLES,
        [
            ("A", True, 0.15),
            ("B", False, 0.085),
            ("C", False, 0.11475),
            ("D", False, 0.0),
        ],
    ),
    (
        ranking.wiki_search_ranked,
        LINK_TABLES,
        [
            (1, 1, "A", 4 * LOG2, 0.15, 0.6 * LOG2),
            (2, 1, "B", LOG2, 0.235, 0.235 * LOG2),
            (2, 2, "A", LOG2, 0.15, 0.15 * LOG2),
        ],
    ),
    (
        wiki.link_degrees,
        LINK_TABLES,
        [
            ("A", True, 3, 0, 2, 0),
            ("B", True, 1, 2, 1, 1),
            ("C", False, 0, 2, 0, 2),
            ("D", True, 0, 0, 0, 0),
        ],
    ),
    (
        wiki.wiki_page_count,
        LINK_TABLES,
        [(False, "f", 1, 1, 3, 3), (True, "", 1, 1, 3, 3)],
    ),
    (
        wiki.resolve_redirects,
        REDIRECT_TABLES,
        [
            ("R", "article", "Q", 2),
            ("S", "article", "Q", 1),
            ("L", "loop", None, None),
            ("M", "missing", None, None),
        ],
    ),
    (
        ranking.pagerank_resolved_links,
        REDIRECT_TABLES,
        [("P", 0, 0.15), ("Q", 2, 0.2775)],
    ),
    (
        search.search_match_details,
        TEXT_TABLES,
        [
            (1, "f0", "a", 1, 4 * LOG2, True),
            (1, "f0", "b", 2, 2 * LOG2, True),
            (1, "f1", "b", 2, 2 * LOG2, False),
        ],
    ),
    (
        search.search_length_normalized,
        TEXT_TABLES,
        [(1, 1, "f1", 2.0), (1, 2, "f0", 6 / math.sqrt(17))],
    ),
    (search.unmatched_query_words, TEXT_TABLES, [("B", 2, 2), ("zzz", 1, 0)]),
    (
        text.document_keywords,
        TEXT_TABLES,
        [("f0", 1, "a", 4 * LOG2), ("f0", 2, "b", LOG2), ("f1", 1, "b", LOG2)],
    ),
    (
        text.documents_tfidf,
        TEXT_TABLES,
        [
            ("a", 0, 10, 4 * LOG2, 4 * LOG2),
            ("b", 0, 1, LOG2, math.log10(2.5)),
            ("b", 1, 1, LOG2, math.log10(2.5)),
        ],
    ),
    (classification.class_priors, APPLICATION_TABLES, [(0, 1, 1 / 3), (1, 2, 2 / 3)]),
    (
        classification.feature_class_counts,
        APPLICATION_TABLES,
        [
            (label, *category, counts[label])
            for category, counts in FEATURE_COUNTS.items()
            for label in (0, 1)
        ],
    ),
    (
        classification.classifier_auc,
        APPLICATION_TABLES,
        [
            ("presence", 2, 1, 0.75, log_loss(729 / 128, 243 / 256)),
            ("multinomial", 2, 1, 0.75, log_loss(2187 / 512, 729 / 1024)),
        ],
    ),
    (
        classification.bayes_yearly_backtest,
        APPLICATION_TABLES,
        [(2020, 3, 3, 0, 2, 2 / 3)],
    ),
    # The predicted odds for the only case in fold 0 cross 1 between smoothing values of 1 and 1.5.
    (
        classification.smoothing_cross_validation,
        make_application_tables(
            (0, 0, "y", None), (1, 1, "x", None), (6, 1, "x", None), (11, 0, "y", None)
        ),
        [
            (alpha, 0, 1, int(alpha <= 1), float(alpha <= 1))
            for alpha in (0.5, 1.0, 1.5, 5.0, 20.0)
        ],
    ),
    # A ridge penalty p shrinks the coefficient from 3 to 3 / (1 + 6p).
    (
        regression.ridge_cross_validation,
        make_observation_tables(
            (5 * i + fold, 3 * x[0], x) for i, x in enumerate(AXES) for fold in range(5)
        ),
        [
            (p, fold, 12, (3 - 3 / (1 + 6 * p)) / 6**0.5)
            for p in (0.0, 0.001, 0.01, 0.1, 1.0)
            for fold in range(5)
        ],
    ),
    (
        regression.regression_holdout,
        make_observation_tables(
            [
                *zip(TRAINING_IDS, (3 * x[0] for x in AXES), AXES, strict=True),
                (1, 1, [0] * 6),
                (3, -3, [0] * 6),
            ]
        ),
        [("train", 12, 0.0, 0.0, 1.0), ("test", 2, math.sqrt(5), 2.0, -0.25)],
    ),
    (
        regression.collinearity_report,
        make_observation_tables(
            (i, i, x)
            for i, x in enumerate([*AXES, AXES[0] + AXES[1], -AXES[0] - AXES[1]])
        ),
        [
            (f"x{i}", f"x{j}", 0.5 if i + j == 3 else 0.0, 4 / 3 if i <= 2 else 1.0)
            for i, j in permutations(range(1, 7), 2)
        ],
    ),
]


@pytest.mark.parametrize(
    ("query", "tables", "expected"),
    HAND_COMPUTED_CASES,
    ids=[query.__name__ for query, *_ in HAND_COMPUTED_CASES],
)
def test_query_matches_hand_computed_result(spark, tmp_path, query, tables, expected):
    assert_same_rows(
        query(spark, write_data_folder(tmp_path, tables)), expected, tolerance=1e-5
    )
