import base64
import random
from collections import defaultdict
from itertools import accumulate

import pytest

from ranksmith.llm.packing import fill_sequences, pack_sequences
from ranksmith.llm.queries import training_sequences
from ranksmith.llm.tables import read_table
from ranksmith.llm.tokens import token_count, token_ids
from tests.llm.support import documents, collect_records, add_conflicting_columns
from tests.support import collect_as_dict, assert_same_rows, frame, collect_rows

DOCS_SCHEMA = "doc_id bigint, n_tokens bigint, source string, cluster bigint"
TOKENS = [*(bytes([value]) for value in range(256)), b"ab", b" ab"]


def validate_and_get_sequences(packed_df, rows, capacity):
    """Assert that each token is packed exactly once and all constraints hold, then return the doc IDs per sequence."""
    conflict_keys = {doc_id: (source, cluster) for doc_id, _, source, cluster in rows}
    sequences = defaultdict(list)
    spans_by_doc = defaultdict(list)
    for chunk in sorted(collect_records(packed_df), key=lambda chunk: chunk["offset"]):
        sequences[chunk["sequence_id"]].append(chunk)
        spans_by_doc[chunk["doc_id"]].append((chunk["first_token"], chunk["n_tokens"]))
    for doc_id, length, *_ in rows:
        assert sorted(spans_by_doc[doc_id]) == [
            (start, min(capacity, length - start))
            for start in range(0, length, capacity)
        ]
    for chunks in sequences.values():
        *offsets, total_tokens = accumulate(
            [chunk["n_tokens"] for chunk in chunks], initial=0
        )
        assert [
            chunk["offset"] for chunk in chunks
        ] == offsets and total_tokens <= capacity
        for key_values in zip(
            *(conflict_keys[chunk["doc_id"]] for chunk in chunks), strict=True
        ):
            assert len(set(key_values) - {None}) == len(key_values) - key_values.count(
                None
            )
    return [[chunk["doc_id"] for chunk in chunks] for chunks in sequences.values()]


def test_assigns_each_chunk_to_best_fit_compatible_sequence(spark):
    rng = random.Random(12)
    lengths = sorted(rng.sample(range(1, 700), 300), reverse=True)
    rows = [
        (doc_id, length, rng.choice("aaabcdef"), rng.randrange(9))
        for doc_id, length in enumerate(lengths)
    ]
    bins = []
    for row in rows:
        bins_with_capacity = [
            bin_rows
            for bin_rows in bins
            if sum(other[1] for other in bin_rows) + row[1] <= 1000
        ]
        compatible_bins = [
            bin_rows
            for bin_rows in bins_with_capacity
            if all(other[2] != row[2] and other[3] != row[3] for other in bin_rows)
        ]
        if compatible_bins:
            max(
                compatible_bins,
                key=lambda bin_rows: sum(other[1] for other in bin_rows),
            ).append(row)
        else:
            bins.append([row])
    actual = validate_and_get_sequences(
        pack_sequences(frame(spark, DOCS_SCHEMA, rows), 1000), rows, 1000
    )
    assert sorted(actual) == sorted([row[0] for row in bin_rows] for bin_rows in bins)


def test_distributes_skewed_source_and_cluster_across_pools(spark, large_scale_plans):
    rng = random.Random(13)
    rows = [
        (
            doc_id,
            rng.randint(1, 250),
            "hot" if doc_id % 3 == 0 else f"s{doc_id % 20}",
            0 if doc_id % 3 == 1 else doc_id,
        )
        for doc_id in range(3000)
    ]
    docs = frame(spark, DOCS_SCHEMA, rows)
    packed = pack_sequences(docs, 128, pool_pieces=500)
    assert sum(row[1] for row in rows) >= 0.95 * 128 * len(
        validate_and_get_sequences(packed, rows, 128)
    )
    assert_same_rows(pack_sequences(docs.repartition(5), 128, pool_pieces=500), packed)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a", 1),
        (2, -3, "a", 1),
        *[(None, 2, None, None)] * 2,
        *[(3, 10, "a", 1)] * 2,
    ]
    chunks = collect_records(
        pack_sequences(
            add_conflicting_columns(
                frame(spark, DOCS_SCHEMA, rows), "pool", "offset", "length"
            ),
            10,
        )
    )
    expected = [
        (1, 0, None),
        (2, 0, None),
        (None, 2, 0),
        (None, 2, 2),
        (3, 10, 0),
        (3, 10, 0),
    ]
    assert_same_rows(
        [(chunk["doc_id"], chunk["n_tokens"], chunk["offset"]) for chunk in chunks],
        expected,
    )
    assert len({chunk["sequence_id"] for chunk in chunks} - {None}) == 3
    oversized_rows = [(1, 10_000_001, "a", 1)]
    assert (
        len(
            validate_and_get_sequences(
                pack_sequences(frame(spark, DOCS_SCHEMA, oversized_rows), 1000),
                oversized_rows,
                1000,
            )
        )
        == 10_001
    )
    assert pack_sequences(frame(spark, DOCS_SCHEMA, [])).count() == 0


def test_filled_sequences_match_packing_plan(spark, large_scale_plans):
    rng = random.Random(15)
    tokens = {
        doc_id: [rng.randrange(50_000) for _ in range(rng.randrange(40))]
        for doc_id in [None, *range(200)]
    }
    rows = [
        (doc_id, len(doc_tokens), rng.choice("aabc"), doc_id, doc_tokens)
        for doc_id, doc_tokens in tokens.items()
    ]
    docs = frame(
        spark,
        f"{DOCS_SCHEMA}, tokens array<int>",
        [*rows, rows[1], (-1, None, None, None, None)],
    )
    expected = defaultdict(lambda: ([], [], []))
    for chunk in collect_records(
        pack_sequences(docs, 16, pool_pieces=100)
        .filter("n_tokens > 0")
        .orderBy("offset")
    ):
        sequence_tokens, doc_ids, offsets = expected[chunk["sequence_id"]]
        sequence_tokens += tokens[chunk["doc_id"]][chunk["first_token"] :][
            : chunk["n_tokens"]
        ]
        doc_ids.append(chunk["doc_id"])
        offsets.append(chunk["offset"])
    filled = fill_sequences(
        add_conflicting_columns(docs, "pool", "length"), 16, pool_pieces=100
    )
    assert_same_rows(
        filled, [(sequence_id, *fields) for sequence_id, fields in expected.items()]
    )
    assert fill_sequences(docs.limit(0)).count() == 0


@pytest.fixture
def vocabulary(tmp_path):
    (tmp_path / "ranks").write_bytes(
        b"".join(
            b"%s %d\n" % (base64.b64encode(token), rank)
            for rank, token in enumerate(TOKENS)
        )
    )
    return str(tmp_path / "ranks")


def test_token_count_uses_given_vocabulary(spark, vocabulary):
    docs = documents(spark, enumerate([None, "", "ab abc", "é"]))
    assert collect_as_dict(docs.select("doc_id", token_count("text", vocabulary))) == {
        0: 0,
        1: 0,
        2: 3,
        3: 2,
    }


def test_tokenization_round_trips_long_words_and_whitespace_runs(spark, vocabulary):
    texts = [
        None,
        "ab é",
        *(f"ab {run * 1_100_000} ab" for run in ("a", " ", "\n", "\u3000", "!\x1f")),
    ]
    token_columns = [token_ids("text", vocabulary), token_count("text", vocabulary)]
    for doc_id, ids, count in collect_rows(
        documents(spark, enumerate(texts)).select("doc_id", *token_columns)
    ):
        assert b"".join(TOKENS[token_id] for token_id in ids).decode() == (
            texts[doc_id] or ""
        ) and count == len(ids)


def test_query_packs_all_tokens_with_low_padding(spark, corpus_dir):
    docs = read_table(spark, corpus_dir, "documents")
    rows = collect_rows(
        docs.select("doc_id", token_count("text") + 1, "source", "text")
    )
    sequences = validate_and_get_sequences(
        training_sequences(spark, corpus_dir), rows, 2048
    )
    assert sum(row[1] for row in rows) >= 0.98 * 2048 * len(sequences)
