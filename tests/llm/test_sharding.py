import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from ranksmith.llm.queries import document_shards
from ranksmith.llm.sharding import assign_shards, build_group_edges, write_shards
from tests.llm.support import (
    collect_records,
    read_table_records,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, frame

DOCS_SCHEMA = "doc_id bigint, size bigint"
LINKS_SCHEMA = "src bigint, dst bigint"


def validate_and_get_shard_sizes(assignments, num_shards):
    """Assert that shard IDs are in range and slots are contiguous, then return each shard's size."""
    shard_sizes = []
    for shard in range(num_shards):
        shard_rows = [row for row in assignments if row["shard"] == shard]
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        shard_sizes.append(sum(max(1, row["size"] or 1) for row in shard_rows))
    assert {row["shard"] for row in assignments} <= set(range(num_shards))
    return shard_sizes


def test_full_shards_swap_documents_to_reduce_edge_cut(spark):
    rng = random.Random(3)
    links = [
        (node, node // 10 * 10 + rng.randrange(10))
        for node in range(400)
        for _ in range(3)
    ]
    docs = frame(spark, DOCS_SCHEMA, [(node, 10) for node in range(400)])
    edge_cuts = []
    for rounds in (0, 8):
        assignments = collect_records(
            assign_shards(docs, frame(spark, LINKS_SCHEMA, links), 4, rounds=rounds)
        )
        assert max(validate_and_get_shard_sizes(assignments, 4)) <= 1020
        shard_by_doc = {row["doc_id"]: row["shard"] for row in assignments}
        edge_cuts.append(
            sum(shard_by_doc[src] != shard_by_doc[dst] for src, dst in links)
        )
    assert edge_cuts[1] < 0.35 * edge_cuts[0]


def test_skewed_group_is_split_to_balance_shards(spark, large_scale_plans):
    rows = [(node, 5, 0 if node % 3 == 0 else None) for node in range(600)]
    docs = frame(spark, f"{DOCS_SCHEMA}, kind int", rows).repartition(3)
    assignments = collect_records(
        assign_shards(docs, build_group_edges(docs, "kind"), 8)
    )
    assert max(validate_and_get_shard_sizes(assignments, 8)) <= 1.02 * 3000 / 8
    assert (
        max(Counter(row["shard"] for row in assignments if row["kind"] == 0).values())
        >= 70
    )


def test_assigns_a_slot_to_every_edge_case_row(spark):
    rows = [
        (None, 3),
        (None, 3),
        (1, None),
        (2, -5),
        (3, 4),
        (3, 4),
        (4, 10**12),
        (5, 2),
    ]
    links = frame(
        spark, LINKS_SCHEMA, [(3, 5), (5, 3), (3, 5), (1, 1), (None, 2), (2, 99)]
    )
    assignments = collect_records(
        assign_shards(
            add_conflicting_columns(frame(spark, DOCS_SCHEMA, rows), "shard", "before"),
            links,
            3,
        )
    )
    validate_and_get_shard_sizes(assignments, 3)
    assert_same_rows(
        [(row["doc_id"], row["size"], row["before"]) for row in assignments],
        [(*row, "own") for row in rows],
    )
    assert len({row["shard"] for row in assignments if row["doc_id"] in (3, 5)}) == 1


def test_empty_input_returns_no_rows(spark):
    assert (
        assign_shards(
            frame(spark, DOCS_SCHEMA, []), frame(spark, LINKS_SCHEMA, []), 1
        ).count()
        == 0
    )


def test_shards_are_written_in_files_of_consecutive_slots(spark, tmp_path):
    rows = [(node or None, node % 2, node // 2) for node in reversed(range(14))]
    assignments_df = add_conflicting_columns(
        frame(spark, "doc_id bigint, shard int, slot bigint", rows).repartition(3),
        "part",
    )
    write_shards(assignments_df, str(tmp_path / "shards"), file_rows=3)
    for shard in range(2):
        for part, slots in enumerate([[0, 1, 2], [3, 4, 5], [6]]):
            (file,) = tmp_path.glob(f"shards/shard={shard}/part={part}/*.parquet")
            assert pq.ParquetFile(file).read()["doc_id"].to_pylist() == [
                2 * slot + shard or None for slot in slots
            ]
    write_shards(assignments_df.limit(0), str(tmp_path / "none"))
    assert not list(tmp_path.glob("none/**/*.parquet"))


def test_query_balances_bytes_and_colocates_duplicate_texts(spark, corpus_dir):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_records(corpus_dir, "documents")
    }
    assignments = collect_records(document_shards(spark, corpus_dir))
    actual = [
        tuple(
            row[name] for name in ("doc_id", "size", "text_crc32", "law", "grown_shard")
        )
        for row in assignments
    ]
    assert_same_rows(
        actual,
        [
            (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
            for doc_id, text in texts.items()
        ],
    )
    shard_sizes = validate_and_get_shard_sizes(assignments, 8)
    assert max(shard_sizes) <= 1.02 * min(shard_sizes)
    shards_by_text = defaultdict(set)
    for row in assignments:
        shards_by_text[texts[row["doc_id"]]].add(row["shard"])
    assert all(len(shards) == 1 for shards in shards_by_text.values())
