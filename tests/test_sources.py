"""Tests for readers, writers and persisted tables."""

import gzip
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from ranksmith.errors import MalformedInputError, MissingTableError, OutputExistsError
from ranksmith.operators.text.search import tokenize_queries, create_single_query
from ranksmith.operators.text.terms import count_documents
from ranksmith.runtime.session import session_settings
from ranksmith.sources.index_store import load_index, push_down_word_filter, save_index
from ranksmith.sources.keyed_text import write_keyed_text
from ranksmith.sources.line_files import write_line_files
from ranksmith.sources.logs import LogTable
from ranksmith.sources.output_folder import publish_table, publishing
from ranksmith.sources.patched import CounterTable, UpsertTable
from ranksmith.sources.text_files import (
    DECOMPRESS_SETTING,
    read_corpus,
    read_document_lines,
)
from ranksmith.sources.versioned import VersionedTable
from tests.support import (
    collect_as_dict,
    assert_same_rows,
    frame,
    read_output_lines,
    get_physical_plan,
    collect_rows,
    write_files,
)

LINES_SCHEMA = "name string, line_no bigint, line string"


def test_read_corpus_preserves_file_names_and_empty_files(spark, tmp_path):
    files = {
        "a b+c%20.txt": "x\r\ny\rz\n\n",
        "ü:#": "last",
        "empty": "",
        ".hidden": "no",
        "_SUCCESS": "no",
    }
    corpus = read_corpus(spark, write_files(tmp_path / "my corpus", files))
    assert count_documents(corpus) == 3
    lines = [("a b+c%20.txt", text) for text in ("x", "y", "z", "")] + [("ü:#", "last")]
    assert_same_rows(
        corpus, lines + [(name, None) for name in ("a b+c%20.txt", "ü:#", "empty")]
    )


def test_line_splitting_is_independent_of_file_size_and_name(spark, tmp_path):
    text = "\ufeffa\r\n\rb\u2028\ufeff»\n\n c \r"
    padding = "x" * 5_000_000
    small_files = ("small", "notes.gz", "d.bz2")
    large_files = ("large %", "large.gz")
    files = dict.fromkeys(small_files, text) | dict.fromkeys(
        large_files, text + padding
    )
    input_dir = write_files(
        tmp_path / "in", files | {"mark": "\ufeff", "unmarked": f"»\r\n{padding}"}
    )
    expected = [
        (name, line)
        for name in files
        for line in ["\ufeffa", "", "b\u2028\ufeff»", "", " c "]
    ]
    expected += [
        ("mark", "\ufeff"),
        ("unmarked", "»"),
        *((name, padding) for name in (*large_files, "unmarked")),
    ]
    assert_same_rows(read_document_lines(spark, input_dir), expected)


def test_files_are_decompressed_when_enabled(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"plain": "a"})
    (tmp_path / "in" / "packed.gz").write_bytes(gzip.compress(b"b\r\nc"))
    with session_settings(spark, {DECOMPRESS_SETTING: True}):
        assert_same_rows(
            read_document_lines(spark, input_dir),
            [("plain", "a"), ("packed.gz", "b"), ("packed.gz", "c")],
        )


def test_rejects_in_progress_files_and_duplicate_file_names(spark, tmp_path):
    with pytest.raises(MalformedInputError, match="x._COPYING_"):
        read_corpus(
            spark, write_files(tmp_path / "copying", {"x._COPYING_": "a", "y": "b"})
        )
    write_files(tmp_path / "in" / "p", {"d.csv": "a"})
    write_files(tmp_path / "in" / "q", {"e.csv": "b"})
    assert_same_rows(
        read_document_lines(spark, str(tmp_path / "in")),
        [("d.csv", "a"), ("e.csv", "b")],
    )
    write_files(tmp_path / "in" / "r", {"d.csv": ""})
    with pytest.raises(MalformedInputError, match="named 'd.csv'"):
        read_document_lines(spark, str(tmp_path / "in"))


def test_write_line_files_preserves_line_order_and_file_names(
    spark, tmp_path, any_plans
):
    rows = [("a b%20+", 1000 * n, f"é{n}\r") for n in range(60)] + [
        ("a b%20+", 5, None),
        ("empty", 1, None),
        ("z", 1, ""),
    ]
    write_line_files(
        frame(spark, LINES_SCHEMA, rows).repartition(4), str(tmp_path / "out %")
    )
    written = {
        file.name: file.read_bytes().decode()
        for file in (tmp_path / "out %").glob("[!._]*")
    }
    assert written == {
        "a b%20+": "".join(f"é{n}\r\n" for n in range(60)),
        "empty": "",
        "z": "\n",
    }


def test_write_line_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PythonException, match="not the base name"):
        write_line_files(
            frame(spark, LINES_SCHEMA, [("x/../../y", 1, "text")]),
            str(tmp_path / "out"),
        )
    assert not (tmp_path / "y").exists() and not (tmp_path / "out").exists()


def test_keyed_text_is_globally_sorted_and_unquoted(spark, tmp_path):
    rows = sorted(
        [
            (term, f"d {n}", n)
            for term in (" ", '"', ". ", "a", "a b", "￮", "🙂")
            for n in range(12)
        ]
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        write_keyed_text(
            frame(spark, "term string, doc string, n int", rows[::-1]),
            str(tmp_path / "out"),
            ["term", "doc"],
            "n",
        )
    assert len(list((tmp_path / "out").glob("part-*"))) > 1
    assert read_output_lines(tmp_path / "out") == [
        f"{term}#####{doc}\t{n}" for term, doc, n in rows
    ]


def test_index_round_trips_and_supports_filter_pushdown(spark, tmp_path):
    rows = [(term, "d", 0.1 + 0.2) for term in ("\t", ' "', "=", "#####", "word")]
    save_index(
        frame(spark, "term string, doc string, tfidf double", rows),
        str(tmp_path / "index"),
    )
    index = load_index(spark, str(tmp_path / "index"))
    assert sorted(collect_rows(index)) == sorted(rows)
    filtered_df = push_down_word_filter(
        index, tokenize_queries(create_single_query(spark, "= word"))
    )
    assert "PushedFilters: [In(term, [=,word])]" in get_physical_plan(filtered_df)
    assert filtered_df.count() == 2


def test_publish_does_not_overwrite_completed_output_by_default(spark, tmp_path):
    publish_table(spark.range(3), str(tmp_path / "out"))
    with pytest.raises(OutputExistsError, match="finished result"):
        publish_table(spark.range(5), str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3


def test_publish_never_replaces_directory_with_unrelated_files(spark, tmp_path):
    output_dir = write_files(tmp_path / "home", {"notes.txt": "mine"})
    with pytest.raises(OutputExistsError, match="notes.txt"):
        publish_table(spark.range(1), output_dir, replace=True)
    assert (tmp_path / "home" / "notes.txt").read_text() == "mine"


def test_publish_backs_up_replaced_output(spark, tmp_path):
    publish_table(spark.range(3), str(tmp_path / "out"))
    assert (
        publish_table(spark.range(5), str(tmp_path / "out"), replace=True).count() == 5
    )
    (backup_dir,) = tmp_path.glob("_out.earlier-*")
    assert spark.read.parquet(f"{backup_dir}/part-*").count() == 3


def test_failed_publish_keeps_previous_output_and_removes_staging_dir(spark, tmp_path):
    publish_table(spark.range(3), str(tmp_path / "out"))
    with pytest.raises(KeyboardInterrupt), publishing(
        spark, str(tmp_path / "out"), replace=True
    ) as staging_dir:
        spark.range(5).write.mode("append").parquet(str(staging_dir))
        raise KeyboardInterrupt
    assert [path.name for path in tmp_path.iterdir()] == ["out"]
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3


def test_versioned_table_ignores_incomplete_and_duplicate_commits(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(MissingTableError):
        table.read()
    table.commit(spark.range(1))
    write_files(tmp_path / "v00000001-dead", {"part-0.parquet": "half written"})
    assert table.versions() == [0] and table.read().count() == 1

    table.commit(spark.range(2))
    table.commit(spark.range(99), version=1)
    assert [
        df.count() for df in (table.read(), table.read(before=1), table.read_all())
    ] == [2, 1, 3]


def test_retention_deletes_only_versions_written_by_same_instance(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).commit(spark.range(1))
    table = VersionedTable(spark, str(tmp_path), keep=1)
    table.commit(spark.range(2))
    table.commit(spark.range(3))
    assert table.versions() == [0, 2]


def test_upsert_replaces_all_rows_for_key_before_and_after_compaction(
    spark, tmp_path, any_plans
):
    table = UpsertTable(spark, str(tmp_path), ["key"], patch_limit=2)
    expected = {}
    for batch in [
        {"a": [1, 2], "b": [3]},
        {"a": [4]},
        {"a": [5, 6], "c": [7]},
        {"b": [8]},
    ]:
        table.commit(
            frame(
                spark,
                "key string, n int",
                [(key, n) for key, values in batch.items() for n in values],
            )
        )
        expected |= batch
        assert_same_rows(
            table.read(), [(key, n) for key, values in expected.items() for n in values]
        )
    assert len(list(Path(tmp_path, "snapshots").iterdir())) == 2
    assert_same_rows(
        table.difference(2), [("a", 4, -1), ("a", 5, 1), ("a", 6, 1), ("c", 7, 1)]
    )
    assert_same_rows(table.difference(3), [("b", 3, -1), ("b", 8, 1)])


def test_counter_table_sums_deltas_idempotently_and_drops_zero_counts(spark, tmp_path):
    table = CounterTable(spark, str(tmp_path), ["key"], patch_limit=2)
    for version, deltas in enumerate(
        [{"a": 2, "b": 1}, {"a": 1}, {"b": -1}, {"c": 5}, {}]
    ):
        for _ in range(2):
            table.commit(frame(spark, "key string, n bigint", deltas.items()), version)
        if version == 3:
            assert collect_as_dict(table.read(before=2)) == {"a": 3, "b": 1}
    assert collect_as_dict(table.read()) == {"a": 3, "c": 5}
    assert collect_as_dict(table.read(before=3)) == {"a": 3}
    assert VersionedTable(spark, str(tmp_path / "snapshots")).versions() == [2, 4]


def test_single_key_patch_prunes_snapshot_scan_to_one_file(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["id"])
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        table.commit(spark.range(1000).repartition(4))
    table.commit(spark.range(7, 8))
    ids_per_file = [
        pq.read_table(file)["id"].to_pylist()
        for file in tmp_path.glob("snapshots/*/*.parquet")
    ]
    assert (
        len(ids_per_file) > 4
        and sum(min(ids) <= 7 <= max(ids) for ids in ids_per_file) == 1
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        (scan,) = [
            line
            for line in get_physical_plan(table.difference(1)).splitlines()
            if "/snapshots/" in line
        ]
    assert "EqualTo(id,7)" in scan


def test_log_table_compacts_batches_across_restarts(spark, tmp_path):
    for version in range(1, 43):
        log = LogTable(spark, str(tmp_path), ["id"])
        for _ in range(2):
            log.commit(spark.range(version, version + 1, numPartitions=1), version)
    assert sorted(collect_rows(log.read_all())) == [
        (version,) for version in range(1, 43)
    ]
    assert len({Path(file).parent for file in log.read_all().inputFiles()}) == 7
    assert log.read_all(before=16).count() == 15


def test_large_snapshot_is_not_rewritten_until_patches_reach_size_threshold(
    spark, tmp_path
):
    def make_df(start, end, value_expr):
        return spark.range(start, end, numPartitions=1).selectExpr(
            "id", f"CAST({value_expr} AS string) AS value"
        )

    table = UpsertTable(spark, str(tmp_path), ["id"])
    snapshots = VersionedTable(spark, str(tmp_path / "snapshots"))
    table.commit(make_df(0, 50_000, "xxhash64(id)"))
    for version in range(1, 26):
        table.commit(make_df(version % 20, version % 20 + 1, version))
    assert snapshots.versions() == [0]
    assert len({Path(file).parent for file in table.unfolded().inputFiles()}) == 5
    assert len(list(tmp_path.glob("patches/v*"))) == 9
    assert_same_rows(table.difference(25), [(5, "5", -1), (5, "25", 1)])
    latest_values = {version % 20: str(version) for version in range(1, 26)}
    assert collect_as_dict(table.read().filter("id < 20")) == latest_values

    table.commit(make_df(30_000, 60_000, "xxhash64(-id)"))
    assert snapshots.versions() == [0, 26] and table.read().count() == 60_000
    assert collect_as_dict(table.read().filter("id < 20")) == latest_values


def test_compacted_deltas_are_not_double_counted_from_merged_dir(spark, tmp_path):
    table = CounterTable(spark, str(tmp_path), ["id"], patch_limit=5)
    for _ in range(10):
        table.commit(spark.range(1, numPartitions=1).selectExpr("id", "1L AS n"))
    assert any("/merged/" in file for file in table.unfolded().inputFiles())
    assert [collect_as_dict(table.read(before)) for before in (8, 9, None)] == [
        {0: 8},
        {0: 9},
        {0: 10},
    ]
