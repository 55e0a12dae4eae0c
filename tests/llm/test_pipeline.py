import random

import pytest

import corpus_pipeline
from ranksmith.errors import OutputExistsError
from ranksmith.llm.tables import SCHEMAS, read_table
from ranksmith.sources.tables import get_table_path
from tests.llm.support import random_words, add_conflicting_columns
from tests.support import frame, collect_rows


def write_corpus_folder(spark, folder, **tables):
    for name, schema in SCHEMAS.items():
        frame(spark, schema, tables.get(name, [])).coalesce(1).write.parquet(
            get_table_path(folder, name)
        )
    return str(folder)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    rng = random.Random(14)
    texts = {doc_id: " ".join(random_words(rng, 80)) for doc_id in range(30)}
    texts |= {
        doc_id: " ".join(f"{word}$$$" for word in random_words(rng, 80))
        for doc_id in range(30, 40)
    }
    labels = [(doc_id, int(doc_id < 30), 0) for doc_id in texts] + [
        (doc_id, 1, None) for doc_id in (50, 51)
    ]
    benchmark_text = " ".join(random_words(rng, 20))
    texts |= {
        40: texts[0],
        41: f"{texts[1]} w1",
        42: f"w1 w2 {benchmark_text} w3",
        43: f"{texts[2]}\nw4 w5",
        50: None,
        51: "",
    }
    texts |= {None: "w7 w8 w9", 52: " ".join(random_words(rng, 50_000))}
    rows = [
        (doc_id, text, None, None, len(text or ""))
        for doc_id, text in [*texts.items(), (3, texts[3])]
    ]
    folder = write_corpus_folder(
        spark, tmp_path, documents=rows, labels=labels, benchmark=[(0, benchmark_text)]
    )

    input_df = docs = add_conflicting_columns(
        read_table(spark, folder, "documents"), "score", "kept", "cluster"
    )
    remaining_ids, removed_by_stage = set(texts), []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        removed_by_stage.append(
            remaining_ids
            - {doc_id for (doc_id,) in collect_rows(docs.select("doc_id"))}
        )
        remaining_ids -= removed_by_stage[-1]
    assert removed_by_stage == [set(range(30, 40)), {40}, {41}, {42}, set()]
    trimmed_doc = (
        spark.read.parquet(f"{folder}/decontamination").filter("doc_id = 43").first()
    )
    assert (trimmed_doc.text, trimmed_doc.n_chars) == ("w4 w5", 5)


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus_folder(spark, tmp_path)).count() == 0


def test_failed_run_resumes_after_completed_stages_unless_input_changed(
    spark, tmp_path, monkeypatch
):
    rows = [(doc_id, "text", None, None, 4) for doc_id in range(4)]
    folder = write_corpus_folder(spark, tmp_path / "data", documents=rows)
    output_dir = str(tmp_path / "out")

    def run_with_filters(first_filter, second_filter):
        stages = [
            ("first", lambda _, docs, __: docs.filter(first_filter)),
            ("second", lambda _, docs, __: docs.filter(second_filter)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return collect_rows(corpus_pipeline.run_pipeline(spark, folder, output_dir))

    failing_filter = "raise_error('stopped') IS NULL"
    with pytest.raises(Exception, match="stopped"):
        run_with_filters("doc_id > 1", failing_filter)
    assert run_with_filters(failing_filter, "doc_id < 3") == [rows[2]]
    frame(spark, SCHEMAS["documents"], rows).write.mode("append").parquet(
        get_table_path(folder, "documents")
    )
    with pytest.raises(OutputExistsError, match="other input"):
        run_with_filters("doc_id > 1", "doc_id < 3")
