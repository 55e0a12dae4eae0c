import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from ranksmith.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from ranksmith.llm.queries import contamination_flags
from tests.llm.support import (
    documents,
    random_words,
    read_table_records,
    add_conflicting_columns,
)
from tests.support import (
    collect_as_dict,
    assert_same_rows,
    frame,
    collect_rows,
    watching_checkpoints,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def find_matching_passages_brute_force(texts, items):
    """Return ``(doc_id, item_id, first_word, n_words)`` for each passage with weighted Jaccard similarity >= 0.8."""

    def get_shingles(words):
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    def sum_idf_weights(shingles):
        return sum(
            math.log1p(len(items) / item_counts.get(shingle, 1)) for shingle in shingles
        )

    item_counts = Counter(shingle for item in items for shingle in get_shingles(item))
    matches = set()
    for item_id, item in enumerate(items):
        item_shingles = get_shingles(item)
        for doc_id, text in enumerate(texts):
            for start in (
                range(1 - len(item), len(text))
                if item_shingles & get_shingles(text)
                else []
            ):
                passage = text[max(start, 0) : start + len(item)]
                passage_shingles = get_shingles(passage)
                if (
                    passage_shingles & item_shingles
                    and round(
                        sum_idf_weights(passage_shingles & item_shingles)
                        / sum_idf_weights(passage_shingles | item_shingles),
                        9,
                    )
                    >= 0.8
                ):
                    matches.add((doc_id, item_id, max(start, 0), len(passage)))
    return matches


def test_matches_for_edited_items_equal_brute_force(spark):
    # Synthetic items, embedded in documents with words deliberately replaced, inserted or deleted.
    rng = random.Random(7)
    edits = [(50, 1, 1), (60, 2, 2), (80, 4, 4), (70, 0, 2), (70, 2, 0)]
    prompt = random_words(rng, 6)
    items = [prompt + random_words(rng, size - len(prompt)) for size, _, _ in edits]
    texts = []
    for item, (size, n_deleted, n_inserted) in zip(items, edits, strict=True):
        for first_word in [*range(60), 2**14 - 20, 2**14]:
            edit_start = rng.randrange(size - n_deleted + 1)
            edited = (
                item[:edit_start]
                + random_words(rng, n_inserted)
                + item[edit_start + n_deleted :]
            )
            texts.append(
                random_words(rng, first_word)
                + edited
                + random_words(rng, first_word % 9)
            )
        texts += [item[7:], item[:-7], item[3:-3], item[: size // 2]]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    matches = find_contamination(
        docs, frame(spark, ITEMS_SCHEMA, list(enumerate(map(" ".join, items))))
    )
    passages = collect_rows(
        matches.select("doc.id", "item_id", "first_word", "n_words")
    )
    assert sorted(passages) == sorted(find_matching_passages_brute_force(texts, items))


def test_word_prefilter_has_no_false_negatives(spark):
    # Synthetic items, some with very few distinct words, embedded with their first or last words deliberately replaced.
    rng = random.Random(9)
    small_vocab = random_words(rng, 3)
    items = [
        random_words(rng, 40),
        small_vocab * 12,
        rng.choices(small_vocab, k=40),
        small_vocab * 6 + random_words(rng, 9),
    ]
    texts = [small_vocab * 40, small_vocab[:1] * 50]
    for item, n_trimmed in product(items, range(7)):
        texts += [
            item[: len(item) - n_trimmed] + random_words(rng, 8),
            random_words(rng, 8) + item[n_trimmed:],
        ]
        texts += [item[: len(item) - n_trimmed], item[n_trimmed:]]
    rows = list(enumerate(map(" ".join, texts)))
    plans = []
    docs = documents(spark, [*rows, *rows[:4], (0, None), (None, "")])
    with watching_checkpoints(plans.append):
        matches = find_contamination(
            docs,
            frame(
                spark, ITEMS_SCHEMA, [*enumerate(map(" ".join, items)), (None, None)]
            ),
        )
    passages = collect_rows(
        matches.select("doc.id", "item_id", "first_word", "n_words")
    )
    assert sorted(passages) == sorted(find_matching_passages_brute_force(texts, items))
    assert any("array_except(words" in plan for plan in plans)
    assert not any("xxhash64(slice(" in plan for plan in plans)


@pytest.mark.parametrize("index_rows", [9000, 600])
def test_finds_items_of_any_length_at_any_offset(spark, index_rows):
    rng = random.Random(4)
    items = {
        length: random_words(rng, length)
        for length in (1, 2, 4, 6, 7, 14, 15, 30, 31, 63, 127, 300)
    }
    rows, expected = [], []
    for length, item in items.items():
        for first_word in [
            *range(9),
            31,
            *([2**14 - 3, 2**14, 40_000] if length in (15, 300) else []),
        ]:
            expected.append((len(rows), length, first_word, 0, 1.0))
            text = (
                random_words(rng, first_word) + item + random_words(rng, first_word % 3)
            )
            rows.append((len(rows), " ".join(text)))
    benchmark = frame(
        spark,
        ITEMS_SCHEMA,
        [(length, " ".join(item)) for length, item in items.items()],
    )
    matches = find_contamination(
        documents(spark, rows), benchmark, similarity=1.0, index_rows=index_rows
    )
    assert_same_rows(
        matches.select("doc.id", "item_id", "first_word", "distance", "similarity"),
        expected,
    )


@pytest.mark.parametrize(
    "index_rows",
    [1_000_000, 100],
    ids=["variants in the index", "variants in the probes"],
)
def test_candidates_equal_windows_within_hamming_radius(spark, index_rows):
    rng, stride, size = random.Random(5), 8, 32
    item = random_words(rng, 40)
    texts = []
    for doc_index in range(150):
        edited = [
            f"x{i}" if rng.random() < 0.06 else word for i, word in enumerate(item)
        ]
        texts.append(
            random_words(rng, 20 + doc_index % stride) + edited + random_words(rng, 20)
        )
    vocabulary = frame(
        spark,
        "word string",
        [(word,) for word in {*item, *(word for text in texts for word in text)}],
    )
    hashes = collect_as_dict(vocabulary.select("word", xxhash64("word")))

    def simhash(window):
        return (
            2
            * (np.array([[hashes[word]] for word in window]) >> np.arange(64) & 1).sum(
                axis=0
            )
            > size
        )

    item_simhashes = [
        simhash(item[offset : offset + size]) for offset in range(len(item) - size + 1)
    ]
    expected = {}
    for doc_id, text in enumerate(texts):
        for start in range(0, len(text) - size + 1, stride):
            for offset, distance in enumerate(
                (simhash(text[start : start + size]) != item_simhashes)
                .sum(axis=1)
                .tolist()
            ):
                if distance <= min(7, expected.get((doc_id, start - offset), 7)):
                    expected[doc_id, start - offset] = distance
    docs = documents(spark, enumerate(map(" ".join, texts)))
    matches = find_contamination(
        docs,
        frame(spark, ITEMS_SCHEMA, [(0, " ".join(item))]),
        similarity=0,
        index_rows=index_rows,
    )
    assert {6, 7} <= set(expected.values())
    assert_same_rows(
        matches.select("doc.id", "first_word", "distance"),
        [(*location, n_bits) for location, n_bits in expected.items()],
    )


def test_simhash_uses_codegen_for_all_window_sizes(spark):
    # Synthetic items, each embedded in documents with one word deliberately replaced.
    rng = random.Random(8)
    stride_and_size = {3: (1, 3), 9: (2, 8), 24: (4, 20), 70: (16, 48), 230: (32, 192)}
    items = {length: random_words(rng, length) for length in stride_and_size}
    texts = [
        [*random_words(rng, 64 + shift), "x", *item[1:]]
        for item in items.values()
        for shift in range(4)
    ]
    texts += items.values()
    vocabulary = frame(
        spark,
        "word string",
        [(word,) for word in {word for text in texts for word in text}],
    )
    hashes = collect_as_dict(vocabulary.select("word", xxhash64("word")))

    def simhashes(words, stride, size):
        bits = np.array([[hashes[word]] for word in words]) >> np.arange(64) & 1
        return [
            (start, 2 * bits[start : start + size].sum(axis=0) > size)
            for start in range(0, len(words) - size + 1, stride)
        ]

    expected = {}
    for (length, (stride, size)), (doc_id, text) in product(
        stride_and_size.items(), enumerate(texts)
    ):
        for (start, doc_simhash), (offset, item_simhash) in product(
            simhashes(text, stride, size), simhashes(items[length], 1, size)
        ):
            first_word, distance = max(start - offset, 0), int(
                (doc_simhash != item_simhash).sum()
            )
            passage = (
                doc_id,
                length,
                first_word,
                min(start - offset + length, len(text)) - first_word,
            )
            if distance <= expected.get(passage, 7):
                expected[passage] = distance
    rows = list(enumerate(map(" ".join, texts)))
    docs = documents(spark, [*rows, rows[-1], (0, None), (None, ""), (None, "?")])
    plans = []
    benchmark = frame(
        spark,
        ITEMS_SCHEMA,
        [(length, " ".join(item)) for length, item in items.items()],
    )
    with watching_checkpoints(plans.append):
        matches = find_contamination(docs, benchmark, similarity=0)
    passages = matches.select("doc.id", "item_id", "first_word", "n_words", "distance")
    assert_same_rows(
        passages, [(*passage, distance) for passage, distance in expected.items()]
    )
    assert not any(
        "lambda" in plan_line and " ^ " in plan_line
        for plan in plans
        for plan_line in plan.splitlines()
    )


def test_verification_weights_shingles_and_handles_edge_case_rows(
    spark, large_scale_plans
):
    rng = random.Random(6)
    prompt = " ".join(random_words(rng, 50))
    standalone_item = random_words(rng, 59)
    questions = [f"{prompt} {' '.join(random_words(rng, 4))}" for _ in range(30)]
    items = [
        *enumerate(questions),
        *[(50, " ".join(standalone_item))] * 2,
        (None, questions[0]),
        (60, None),
        (61, "?"),
    ]
    rows = [
        (1, f"before {questions[3].upper().replace(' ', ',\n')} after"),
        (2, f"{prompt} but another ending entirely"),
        (3, " ".join(["before", *standalone_item[:-1], "changed"])),
        (
            4,
            " ".join(
                word
                for pair in zip(
                    standalone_item[1::2], standalone_item[::2], strict=False
                )
                for word in pair
            ),
        ),
        *[(None, questions[0])] * 2,
        (5, None),
        (6, ""),
    ]
    docs = add_conflicting_columns(documents(spark, rows), "item_id", "key")
    matches = find_contamination(
        docs, add_conflicting_columns(frame(spark, ITEMS_SCHEMA, items), "item")
    )
    flags = flag_contaminated(docs, matches).select(
        "doc_id", "contaminated", "n_items", "similarity"
    )
    clean_rows = [(doc_id, False, 0, None) for doc_id in (2, 4, 5, 6)]
    assert_same_rows(
        flags,
        [
            (1, True, 1, 1.0),
            (3, True, 1, 54 / 56),
            *[(None, True, 2, 1.0)] * 2,
            *clean_rows,
        ],
        1e-8,
    )
    clean_docs = drop_contaminated(docs, matches)
    assert clean_docs.columns == docs.columns and sorted(
        row[0] for row in collect_rows(clean_docs)
    ) == [2, 4, 5, 6]


def test_windows_and_shingles_share_one_scan_when_index_fits(spark):
    # A synthetic item, embedded with words deliberately replaced, plus null, empty and duplicate rows.
    item = random_words(random.Random(10), 60)
    original = " ".join(item)
    edited = " ".join([*item[:29], "x", "y", *item[31:]])
    docs = documents(
        spark, [(1, original), *[(2, edited)] * 2, (2, None), (None, original), (3, "")]
    )
    expected = [(1, 0, 0), (2, 0, None), (None, 0, 0)]
    for index_rows, expected_scans in ((1000, 1), (52, 2)):
        plans = []
        with watching_checkpoints(plans.append):
            matches = find_contamination(
                docs,
                frame(spark, ITEMS_SCHEMA, [(0, original)]),
                radius=0,
                index_rows=index_rows,
            )
        assert_same_rows(
            matches.filter("n_words = 60").select("doc.id", "first_word", "distance"),
            expected,
        )
        assert sum("doc_id" in plan for plan in plans) == expected_scans


def test_empty_input_returns_no_matches(spark):
    assert (
        find_contamination(
            documents(spark, [(1, "some words")]), frame(spark, ITEMS_SCHEMA, [])
        ).count()
        == 0
    )
    assert (
        find_contamination(
            documents(spark, []), frame(spark, ITEMS_SCHEMA, [(1, "some words")])
        ).count()
        == 0
    )


def test_query_flags_contaminated_documents_without_shuffling_text(spark, corpus_dir):
    plans = []
    with watching_checkpoints(plans.append):
        flags = collect_as_dict(
            contamination_flags(spark, corpus_dir).select("doc_id", "contaminated")
        )
    items = [item["text"] for item in read_table_records(corpus_dir, "benchmark")]
    docs = read_table_records(corpus_dir, "documents")
    assert flags == {
        doc["doc_id"]: any(item in doc["text"] for item in items) for doc in docs
    }
    (search_plan,) = [plan for plan in plans if "bit_count" in plan]
    assert "Exchange hashpartitioning" not in search_plan and not any(
        "Python" in plan for plan in plans
    )
