"""End-to-end tests that run the batch jobs through the CLI on real directories. All input data is synthetic."""

import math
from datetime import datetime

import pytest

from ranksmith import cli
from ranksmith.errors import MalformedInputError
from ranksmith.jobs import classification, wiki
from ranksmith.jobs.merges import LinkTable
from ranksmith.operators.graph.pagerank import PageRankGraph
from ranksmith.sources.quarantine import read_quarantine
from ranksmith.sources.tables import SCHEMAS
from ranksmith.sources.text_files import read_lines
from ranksmith.sources.versioned import VersionedTable
from ranksmith.streaming.links import BacklinkCounts
from tests.support import (
    collect_as_dict,
    assert_same_rows,
    frame,
    read_output_lines,
    watching_checkpoints,
    write_files,
)

CORPUS = {"a b.txt": "Data data, spark\n", "c+d": "data\r\n=\r\n", "empty": ""}
WIKI_DUMP = """<title>A</title> <text>[[B]] [[B]] [[X|x]]</text>\r

<title>B</title> <text>[[A]][[C]]</text>
<title>C</title> <text>none</text>
<title>cut off
<title>D</title> <text>none</text>
<title>E</title> <text>[[A]]</text>
"""
EXPECTED_RANKS = {
    "A": 0.449303892,
    "B": 0.404635245,
    "C": 0.321803892,
    "X|x": 0.277317623,
    "E": 0.15,
}
EXPECTED_BACKLINKS = ["A\tB#####E", "B\tA#####A", "C\tB", "X|x\tA"]
XY_FILES = {
    "plane": "1,0,0\n3,1,0\n-2, 0, 1\n0,1,1\ny,x,z\n2,2,1\n9,9\n",
    "twins": "1,1, 1\n2,2, 2\n4,3, 3\n3,5, 5\n",
}
APPLICATIONS_CSV = "CASE_STATUS,x\ncut,off\n" + "".join(
    f'{"CERTIFIED" if n % 2 else "DENIED"},"FIRM, {n}",soc{n % 2},job,Y,50000,2020,town,CA\n'
    for n in range(60)
)


def run(*args):
    return cli.main([str(arg) for arg in args])


def read_approx_key_values(output_dir):
    return [
        (key, pytest.approx(float(value)))
        for key, value in (line.split("\t") for line in read_output_lines(output_dir))
    ]


@pytest.fixture
def corpus(spark, tmp_path):
    return write_files(tmp_path / "corpus", CORPUS)


@pytest.fixture
def dump(spark, tmp_path):
    return write_files(tmp_path / "dump", {"wiki.txt": WIKI_DUMP})


@pytest.fixture
def out(spark, tmp_path):
    return tmp_path / "out"


def test_word_count(corpus, out, capsys):
    expected = [
        ",#####a b.txt\t1",
        "=#####c+d\t1",
        "data#####a b.txt\t2",
        "data#####c+d\t1",
        "spark#####a b.txt\t1",
    ]
    assert run("word-count", corpus, out) == 0
    assert run("word-count", corpus, out, "--keep-case") == 1
    assert "already holds a finished result" in capsys.readouterr().err
    assert read_output_lines(out) == expected


def test_rerun_overwrites_partial_output(corpus, out):
    write_files(out, {"part-00099": "half a li"})
    assert run("term-frequency", corpus, out) == 0
    assert len(read_output_lines(out)) == 5
    assert ("data#####a b.txt", 1 + math.log10(2)) in read_approx_key_values(out)


@pytest.mark.parametrize(
    ("options", "idf"), [([], math.log10(2)), (["--idf", "exact"], math.log10(2.5))]
)
def test_tfidf_includes_empty_file_in_document_count(corpus, out, options, idf):
    assert run("tfidf", corpus, out, *options) == 0
    assert ("data#####c+d", idf) in read_approx_key_values(out)
    assert ("=#####c+d", math.log10(4)) in read_approx_key_values(out)


def test_indexed_search_matches_direct_search(corpus, tmp_path):
    assert run("search", corpus, tmp_path / "direct", "data = Spark") == 0
    assert run("build-index", corpus, tmp_path / "index") == 0
    assert (
        run("search-index", tmp_path / "index", tmp_path / "indexed", "data = Spark")
        == 0
    )
    expected = [
        ("a b.txt", (1 + math.log10(2)) * math.log10(2)),
        ("c+d", math.log10(8)),
    ]
    assert read_approx_key_values(tmp_path / "direct") == expected
    assert read_approx_key_values(tmp_path / "indexed") == expected


def test_backlinks_job_overwrites_existing_index(spark, dump, out):
    write_files(out, {"part-00000": "Old\tindex\n", "_SUCCESS": ""})
    assert run("backlinks", dump, out) == 0
    assert read_output_lines(out) == EXPECTED_BACKLINKS
    assert_same_rows(
        read_quarantine(spark, str(out)), [("wiki.txt", "<title>cut off", "title")]
    )


def test_backlinks_for_hot_key_are_written_on_one_line(
    tmp_path, out, large_scale_plans
):
    pages = [
        f"<title>p{n:02}</title><text>[[hub]] [[a{n:02}]] [[z]] [[z]]</text>\n"
        for n in range(60)
    ]
    assert (
        run(
            "backlinks",
            write_files(tmp_path / "in", {"dump": "".join(pages[::-1])}),
            out,
        )
        == 0
    )
    titles = [f"p{n:02}" for n in range(60)]
    expected = [f"a{title[1:]}\t{title}" for title in titles]
    assert read_output_lines(out) == [
        *expected,
        "hub\t" + "#####".join(titles),
        "z\t" + "#####".join(sorted(titles * 2)),
    ]


def test_pagerank_writes_sorted_ranks_and_side_outputs(spark, dump, out):
    assert run("pagerank", dump, out) == 0
    assert read_approx_key_values(out) == list(EXPECTED_RANKS.items())
    assert read_output_lines(out / "_backlinks") == EXPECTED_BACKLINKS
    assert read_output_lines(out / "_page_count") == ["n_pages\t5"]
    assert spark.read.text(str(out)).count() == len(EXPECTED_RANKS)
    assert sorted(path.name for path in out.parent.iterdir()) == ["dump", "out"]
    assert run("pagerank", dump, out) == 1


def test_resumed_pagerank_skips_completed_steps_and_matches_uninterrupted_run(
    spark, dump, out, monkeypatch
):
    assert run("pagerank-resumable", dump, out, "--stop-after", 5) == 0
    write_files(out / "v00000009-dead", {"part-0.parquet": "half written"})

    step_calls, original_step = [], PageRankGraph.step
    monkeypatch.setattr(
        PageRankGraph,
        "step",
        lambda *args: step_calls.append(1) or original_step(*args),
    )
    second_run = wiki.rank_resumably(read_lines(spark, dump), str(out))
    third_run = wiki.rank_resumably(read_lines(spark, dump), str(out))

    assert (
        second_run.first_step,
        second_run.last_step,
        third_run.first_step,
        len(step_calls),
    ) == (5, 10, 10, 5)
    assert collect_as_dict(third_run.ranks) == pytest.approx(EXPECTED_RANKS)
    assert VersionedTable(spark, str(out)).versions() == [
        5,
        10,
    ] and third_run.leftover_steps == [5]

    assert run("pagerank-resumable", dump, out) == 0
    assert read_approx_key_values(out / "ranks-10") == list(EXPECTED_RANKS.items())
    assert_same_rows(
        read_quarantine(spark, str(out / "input")),
        [("wiki.txt", "<title>cut off", "title")],
    )


def test_resume_rejects_changed_input_or_settings(dump, tmp_path, out, capsys):
    assert run("pagerank-resumable", dump, out, "--strict") == 1
    assert run("pagerank-resumable", dump, out, "--steps", 1, "--damping", 0.5) == 0
    assert ("C", 0.5 + 0.5 * 0.2 / 2) in read_approx_key_values(out / "ranks-1")
    other_dump = write_files(
        tmp_path / "other", {"wiki.txt": WIKI_DUMP.replace("[[C]]", "[[D]]")}
    )
    assert (
        run("pagerank-resumable", dump, out),
        run("pagerank-resumable", other_dump, out, "--damping", 0.5),
    ) == (1, 1)
    assert capsys.readouterr().err.count("belongs to other input") == 2


def test_backlinks_job_paginates_and_logs_stale_staging_dirs(
    dump, tmp_path, out, caplog
):
    write_files(tmp_path / "_out.staging-dead", {"part-0": "half"})
    assert run("backlinks", dump, out, "--page-size", 1) == 0
    assert read_output_lines(out) == ["A\tB", "A\tE", *EXPECTED_BACKLINKS[1:]]
    assert (
        "_out.staging-dead" in caplog.text and (tmp_path / "_out.staging-dead").exists()
    )


def test_large_regression_report_is_not_truncated(spark, tmp_path, capsys):
    assert (
        run(
            "regression",
            write_files(
                tmp_path / "xy", {f"set{n}": XY_FILES["plane"] for n in range(100)}
            ),
        )
        == 0
    )
    assert (
        sum(line.startswith("set") for line in capsys.readouterr().out.splitlines())
        == 300
    )


def test_regression_does_not_checkpoint_raw_lines(tmp_path, out):
    checkpoint_plans = []
    with watching_checkpoints(checkpoint_plans.append):
        assert (
            run("regression", write_files(tmp_path / "xy", XY_FILES), "--output", out)
            == 0
        )
    (scan_plan,) = [plan for plan in checkpoint_plans if "FileScan" in plan]
    assert "MapInArrow" in scan_plan


def test_duplicate_lines_are_sampled_independently(spark, tmp_path, out):
    input_dir = write_files(tmp_path / "csv", {"2020.csv": APPLICATIONS_CSV * 100})
    assert run("compare-classifiers", input_dir, "--output", out, "--sample", 100) == 0
    assert all(
        10 < row.n_test < 60 and row.accuracy == 1
        for row in spark.read.parquet(str(out)).collect()
    )


def test_smoothing_option_is_applied_to_saved_model(spark, tmp_path, out):
    assert (
        run(
            "ingest-applications",
            write_files(tmp_path / "csv", {"2020.csv": APPLICATIONS_CSV}),
            tmp_path / "records",
        )
        == 0
    )
    assert run("train-classifier", tmp_path / "records", out, "--smoothing", 1.5) == 0
    assert spark.read.parquet(str(out)).filter(
        "category = 'soc1'"
    ).first().likelihood_0 == pytest.approx(1.5 / 33)


def test_regression_reports_coefficients_and_singular_fits(
    spark, tmp_path, out, capsys
):
    assert (
        run("regression", write_files(tmp_path / "xy", XY_FILES), "--output", out) == 0
    )
    assert "singular" in capsys.readouterr().out
    expected = [
        ("plane", i, 5, False, value) for i, value in enumerate([1.0, 2.0, -3.0])
    ]
    assert_same_rows(
        spark.read.parquet(str(out)),
        expected + [("twins", i, 4, True, None) for i in range(3)],
    )
    assert_same_rows(
        read_quarantine(spark, str(out)),
        [("plane", "y,x,z", "number"), ("plane", "9,9", "width")],
    )


@pytest.mark.parametrize(("options", "records"), [([], 60), (["--sample", 40], 40)])
def test_both_classifiers_reach_full_accuracy_on_separable_data(
    spark, tmp_path, out, options, records
):
    input_dir = write_files(tmp_path / "csv", {"2020.csv": APPLICATIONS_CSV})
    assert run("compare-classifiers", input_dir, "--output", out, *options) == 0
    report = spark.read.parquet(str(out)).selectExpr(
        "model", "n_train + n_test", "accuracy"
    )
    assert_same_rows(
        report, [("presence", records, 1.0), ("multinomial", records, 1.0)]
    )


def test_single_class_input_fails_with_clear_error(spark, tmp_path, capsys):
    assert (
        run(
            "compare-classifiers",
            write_files(
                tmp_path / "csv", {"a": APPLICATIONS_CSV.replace("DENIED", "CERTIFIED")}
            ),
        )
        == 1
    )
    assert "training needs both labels" in capsys.readouterr().err


@pytest.mark.parametrize(
    "command",
    [
        "ingest-pages",
        "backlinks",
        "pagerank",
        "ingest-xy",
        "regression",
        "ingest-applications",
        "compare-classifiers",
    ],
)
def test_strict_mode_reports_malformed_line_and_writes_nothing(
    tmp_path, out, capsys, command
):
    output_args = (
        ["--output", out] if command in ("regression", "compare-classifiers") else [out]
    )
    assert (
        run(
            command,
            write_files(tmp_path / "in", {"a": "bad line\n"}),
            *output_args,
            "--strict",
        )
        == 1
    )
    assert "bad line" in capsys.readouterr().err
    assert [path.name for path in tmp_path.iterdir()] == ["in"]


def test_strict_mode_accepts_valid_input(spark, tmp_path, out):
    input_dir = write_files(
        tmp_path / "in", {"a": "<title>A</title><text>x</text>\n\n"}
    )
    assert run("ingest-pages", input_dir, out, "--strict") == 0
    assert_same_rows(spark.read.parquet(str(out)), [("a", "A", ">x")])
    assert read_quarantine(spark, str(out)).count() == 0


def test_null_wage_is_quarantined_or_raises_in_strict_mode(spark, tmp_path):
    rows = [(1, "CERTIFIED", None, 5.0, "CA"), (2, "DENIED", "x", None, "NY")]
    applications = frame(
        spark, "id int, status string, soc string, wage double, state string", rows
    )
    assert_same_rows(
        classification.prepare_cases(applications, "id", str(tmp_path / "a")),
        [(1, 1, 0, "", "CA")],
    )
    assert_same_rows(read_quarantine(spark, str(tmp_path / "a")), [(*rows[1], "wage")])
    with pytest.raises(MalformedInputError):
        classification.prepare_cases(
            applications, "id", str(tmp_path / "b"), strict=True
        )


def test_query_command_prints_and_writes_result(spark, awkward_dir, out, capsys):
    assert run("query", "sample_applications", awkward_dir, "--output", out) == 0
    assert "sample_size" in capsys.readouterr().out
    assert collect_as_dict(
        spark.read.parquet(str(out)).groupBy("sample_size").count()
    ) == {200: 150, 40_000: 150}


@pytest.mark.parametrize(
    "command", [[], *([command] for command in cli.COMMANDS)], ids=str
)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        run(*command, "--help")
    assert "usage: ranksmith" in capsys.readouterr().out


def test_ingest_train_and_score_end_to_end(spark, tmp_path, out):
    records_dir = tmp_path / "records"
    model_dir = tmp_path / "model"
    assert (
        run(
            "ingest-applications",
            write_files(tmp_path / "csv", {"2020.csv": APPLICATIONS_CSV}),
            records_dir,
        )
        == 0
    )
    assert run("train-classifier", records_dir, model_dir, "--form", "multinomial") == 0
    assert run("score-applications", records_dir, model_dir, out) == 0
    prediction_counts = (
        spark.read.parquet(str(out)).groupBy("status", "prediction").count()
    )
    assert_same_rows(prediction_counts, [("CERTIFIED", 1, 30), ("DENIED", 0, 30)])


def test_batch_merge_and_streaming_apply_edits_to_ingested_pages(
    spark, dump, tmp_path, capsys
):
    pages_dir, feed_dir, links_dir, counts_dir = (
        str(tmp_path / name) for name in ("pages", "feed", "links", "counts")
    )
    timestamp = datetime(2025, 1, 1)
    edits = [
        (1, "A", False, "[[C]]", timestamp, timestamp),
        (2, "B", True, None, timestamp, timestamp),
    ]
    frame(spark, SCHEMAS["wiki_edits"], edits).write.parquet(feed_dir)
    assert run("ingest-pages", dump, pages_dir) == 0

    assert run("merge-edits", feed_dir, links_dir) == 1
    assert "no complete version" in capsys.readouterr().err
    assert run("merge-edits", feed_dir, links_dir, "--pages", pages_dir) == 0
    assert_same_rows(LinkTable(spark, links_dir).read(), [("A", "C", 1), ("E", "A", 1)])

    assert run("stream-backlinks", feed_dir, counts_dir, pages_dir) == 0
    assert_same_rows(
        BacklinkCounts(spark, counts_dir).read(), [("C", 1, 1), ("A", 1, 1)]
    )
