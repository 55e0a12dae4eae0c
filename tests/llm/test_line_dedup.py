import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import create_map

from ranksmith.llm.line_dedup import (
    MinRunLength,
    delete_repeated_runs,
    drop_repeated_text,
)
from ranksmith.llm.queries import texts_without_repeats
from tests.llm.support import (
    documents,
    collect_records,
    read_table_records,
    add_conflicting_columns,
    words,
)
from tests.support import (
    collect_as_dict,
    assert_same_rows,
    frame,
    get_physical_plan,
    watching_checkpoints,
)


def common_passage_length(left, left_index, right, right_index):
    """Return the word count of the longest common passage aligned at ``left_index`` and ``right_index``."""
    before = after = 0
    while (
        before < min(left_index, right_index)
        and left[left_index - before - 1] == right[right_index - before - 1]
    ):
        before += 1
    while (
        after < min(len(left) - left_index, len(right) - right_index)
        and left[left_index + after] == right[right_index + after]
    ):
        after += 1
    return before + after


def find_duplicate_passages_brute_force(texts, min_run_length):
    """Return the deduplicated texts, matching each line to every earlier equal line and fully extending each match."""
    occurrences, result = defaultdict(list), {}
    for doc_id, text in sorted(texts.items()):
        lines = text.split("\n")
        line_numbers = [number for number, line in enumerate(lines) if words(line)]
        doc_lines, lines_to_delete = [
            lines[number].strip(" \t\r\x0b\x0c") for number in line_numbers
        ], set()
        doc_words, offset = words(text), 0
        for start, line in enumerate(doc_lines):
            for other_lines, other_start, *other_words_and_offset in occurrences[line]:
                length = 1
                while (
                    length < min(len(doc_lines) - start, len(other_lines) - other_start)
                    and doc_lines[start + length] == other_lines[other_start + length]
                ):
                    length += 1
                if (
                    length >= min_run_length.lines
                    or common_passage_length(doc_words, offset, *other_words_and_offset)
                    >= min_run_length.words
                ):
                    lines_to_delete.update(
                        range(line_numbers[start], line_numbers[start + length - 1] + 1)
                    )
            occurrences[line].append((doc_lines, start, doc_words, offset))
            offset += len(words(line))
        result[doc_id] = "\n".join(
            line for number, line in enumerate(lines) if number not in lines_to_delete
        )
    return result


@pytest.mark.parametrize("shortest", [MinRunLength(3, 50), MinRunLength(5, 7)])
def test_deletions_match_brute_force_with_boilerplate_lines(
    spark, shortest, large_scale_plans
):
    rng = random.Random(shortest.lines)
    lines = [
        "stock",
        "stock\r",
        "",
        " ",
        "one two three four",
        *(f"line {number}" for number in range(12)),
    ]
    weights = [12, 2, 2, 1, 3, *[1] * 12]
    texts = {
        doc_id: "\n".join(rng.choices(lines, weights, k=rng.randrange(1, 16)))
        for doc_id in range(60)
    }
    result = delete_repeated_runs(documents(spark, texts.items()), shortest)
    assert collect_as_dict(
        result.select("doc_id", "text")
    ) == find_duplicate_passages_brute_force(texts, shortest)


def test_removes_only_whole_lines_when_passage_starts_and_ends_mid_line(spark):
    # Words per line of each synthetic passage. The passage covers only part of its first and last lines.
    layouts = [
        (20, 20, 20),
        (15, 15, 0, 15, 15),
        (48, 1, 1),
        (0, 1, 49),
        (25, 1, 24),
        (24, 1, 24),
        (0, 49, 0),
    ]
    texts, expected = {}, {}
    for doc_id, layout in enumerate(layouts):
        lines = [
            " ".join(f"p{doc_id}-{number}-{i}" for i in range(size))
            for number, size in enumerate(layout)
        ]
        passage = "\n".join(lines)
        boundary_lines = f"{lines[0]}\n{lines[-1]}"
        texts[doc_id] = expected[doc_id] = f"original {passage} original"
        texts[100 + doc_id] = f"copy {passage} copy"
        expected[100 + doc_id] = (
            f"copy {boundary_lines if sum(layout) >= 50 else passage} copy"
        )
    assert (
        collect_as_dict(drop_repeated_text(documents(spark, texts.items()))) == expected
    )


def test_handles_edge_case_rows(spark):
    passage = " ".join(f"p{number}" for number in range(50))
    long_text = "\n".join(f"row {number}" for number in range(30_000))
    cases = [
        (None, "a\nb\nc", "a\nb\nc", []),
        (1, "x\na\n\nb\nc\ny\na\nb", "x\ny\na\nb", [(1, 4)]),
        (2, passage, passage, []),
        (2, passage, passage, []),
        (3, f"{passage}\nown\n{passage}\n", "own\n", [(0, 0), (2, 2)]),
        (4, None, None, []),
        (5, "", "", []),
        (6, "z\n" * 5, "z\n", [(1, 4)]),
        (7, long_text, long_text, []),
        (8, long_text, "", [(0, 29_999)]),
    ]
    docs = add_conflicting_columns(
        documents(spark, [case[:2] for case in cases]), "deleted", "deleted_runs"
    )
    actual = [
        (
            row["doc_id"],
            row["text"],
            [tuple(run.values()) for run in row["deleted_runs"]],
            row["deleted"],
        )
        for row in collect_records(delete_repeated_runs(docs))
    ]
    assert_same_rows(
        actual, [(doc_id, text, runs, "own") for doc_id, _, text, runs in cases]
    )


def test_filter_drops_emptied_documents_and_preserves_schema(spark):
    rows = [
        (1, "a\nb\nc", 5),
        (2, "a\nb\nc\n", 6),
        (3, "a\nb\nc\nd", 7),
        (4, None, None),
    ]
    docs = frame(spark, "doc_id bigint, text string, n_chars bigint", rows).withColumn(
        "tags", create_map()
    )
    deduplicated = drop_repeated_text(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_same_rows(deduplicated.drop("tags"), [rows[0], (3, "d", 1), rows[3]])


def test_document_with_many_lines_takes_linear_time(spark):
    half = "".join(f"line {number}\n" for number in range(100_000))
    assert collect_as_dict(drop_repeated_text(documents(spark, [(1, half * 2)]))) == {
        1: half
    }


def test_empty_input_returns_no_rows(spark):
    assert delete_repeated_runs(documents(spark, [])).count() == 0


def test_query_matches_brute_force_without_python_udfs(spark, corpus_dir):
    plans = []
    with watching_checkpoints(plans.append):
        result = texts_without_repeats(spark, corpus_dir)
    assert not any(
        operator in plan
        for plan in [*plans, get_physical_plan(result)]
        for operator in ("Python", "Arrow", "Cartesian")
    )
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table_records(corpus_dir, "documents")
    }
    assert collect_as_dict(
        result.select("doc_id", "text")
    ) == find_duplicate_passages_brute_force(texts, MinRunLength())
