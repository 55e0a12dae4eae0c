import random
from itertools import combinations
from unittest.mock import patch

import pyarrow as pa
import pytest

from ranksmith.llm import near_dedup
from ranksmith.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from ranksmith.llm.queries import near_duplicates
from ranksmith.llm.queries_sql import NEAR_DUPLICATE_COMPONENTS_SQL
from ranksmith.llm.sketches import BottomK
from tests.llm.support import (
    assert_matches_sql,
    documents,
    random_words,
    add_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, collect_rows


def shingles(text):
    tokens = words((text or "").encode().lower().decode())
    return {tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4)) if tokens}


def cluster_duplicates_brute_force(texts, threshold_percent):
    shingle_sets, labels = [shingles(text) for text in texts], list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if shingle_sets[left] and 100 * len(
            shingle_sets[left] & shingle_sets[right]
        ) >= threshold_percent * len(shingle_sets[left] | shingle_sets[right]):
            min_label, max_label = sorted([labels[left], labels[right]])
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def apply_random_edits(rng, base, n_edits):
    edited = list(base)
    for position in rng.sample(range(len(base)), n_edits):
        edited[position] = rng.choice(["x", "y", *random_words(rng, 2)])
    return edited


def test_shingle_set_sizes_match_python_sets():
    rng = random.Random(7)
    chars = ["a", "A", "b", "É", "é", " ", " ", "\n", "\x0b", "\u00a0", "\0"]
    texts = [
        None,
        "",
        " ",
        *("".join(rng.choices(chars, k=rng.randrange(60))) for _ in range(500)),
    ]
    texts.insert(200, "long text " * 300_000)
    assert [
        len(shingle_set) for shingle_set in BottomK().shingle_sets(pa.array(texts))
    ] == [len(shingles(text)) for text in texts]


def test_components_match_brute_force_for_sparse_clusters_chains_and_boilerplate(
    spark, large_scale_plans
):
    rng = random.Random(8)
    base, boilerplate, story = (random_words(rng, count) for count in (120, 24, 400))
    texts = [apply_random_edits(rng, base, rng.randint(1, 3)) for _ in range(300)]
    texts += [boilerplate + random_words(rng, rng.randrange(1, 6)) for _ in range(60)]
    texts += [story[start : start + 100] for start in range(0, 300, 7)]
    texts = [" ".join(text) for text in rng.sample(texts, len(texts))]
    expected = cluster_duplicates_brute_force(texts, 85)
    assert 50 < sum(is_kept for *_, is_kept in expected) < 300
    assert_same_rows(
        near_duplicate_groups(documents(spark, enumerate(texts)), BottomK(0.85)),
        expected,
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    rng = random.Random(9)
    story = random_words(rng, 24)
    long_text = random_words(rng, 100_000)
    cases = [
        (1, " ".join(story), 20, 1, True),
        (2, " ".join(story[:21]).upper(), 17, 1, False),
        (3, " ".join(story[4:]), 16, 3, True),
        (None, " ".join(story), 20, 1, False),
        (None, "on its own", 1, None, True),
        *[(4, "two words", 1, 4, True)] * 2,
        (5, "Two\twords ", 1, 4, False),
        *[
            (doc_id, text, 0, doc_id, True)
            for doc_id, text in [(6, None), (7, ""), (8, ""), (9, " ")]
        ],
        (10, " ".join(long_text), 99_996, 10, True),
        (11, " ".join(long_text[9_000:]), 90_996, 10, False),
    ]
    docs = add_conflicting_columns(
        documents(spark, [case[:2] for case in cases]), "kept", "sketch"
    )
    assert_same_rows(
        near_duplicate_groups(docs, BottomK(0.85)),
        [(doc_id, *rest) for doc_id, _, *rest in cases],
    )


def test_candidate_rows_scale_linearly_with_large_cluster_and_boilerplate(spark):
    rng = random.Random(10)
    base = random_words(rng, 100)
    boilerplate = random_words(rng, 30)
    texts = [
        (
            [*base, f"own{doc_id}"]
            if doc_id % 3 == 0
            else boilerplate + random_words(rng, 70)
        )
        for doc_id in range(3000)
    ]
    docs = add_conflicting_columns(documents(spark, enumerate(map(" ".join, texts))))
    candidate_row_counts = []
    original_store = near_dedup.store

    def store_and_count_rows(df):
        table = original_store(df)
        candidate_row_counts.append(table.rows if "is_guest" in df.columns else 0)
        return table

    with patch.object(near_dedup, "store", store_and_count_rows):
        deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row[0] for row in collect_rows(deduplicated)) == [
        doc_id for doc_id in range(3000) if doc_id % 3 or not doc_id
    ]
    assert 1000 <= sum(candidate_row_counts) <= 1500


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_rejects_sketch_too_small_for_similarity_threshold():
    with pytest.raises(ValueError):
        BottomK(similarity=0.1, size=16)


def test_query_matches_reference_sql(spark, corpus_dir):
    assert_matches_sql(
        near_duplicates(spark, corpus_dir), corpus_dir, NEAR_DUPLICATE_COMPONENTS_SQL
    )
