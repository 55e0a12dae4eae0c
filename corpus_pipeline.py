"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the output of the previous stage and the directory containing the ``labels`` and
``benchmark`` tables. All stages except the last preserve the input schema. Null text is treated as
empty, rows with the same id and text are kept or dropped together, and empty input yields empty output.

    spark-submit corpus_pipeline.py DATA_DIR OUT_DIR
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ranksmith.errors import OutputExistsError
from ranksmith.llm.decontamination import drop_contaminated, find_contamination
from ranksmith.llm.line_dedup import drop_repeated_text
from ranksmith.llm.near_dedup import drop_near_duplicates
from ranksmith.llm.quality_classifier import drop_low_quality
from ranksmith.llm.queries import train_on_quality_labels, pack_documents
from ranksmith.llm.tables import folder_fingerprint, read_table
from ranksmith.runtime.locations import HadoopPath
from ranksmith.runtime.scratch import clears_checkpoints, new_scratch_path
from ranksmith.runtime.session import build_session
from ranksmith.sources.output_folder import publish_table

INPUT_TABLES = ("documents", "labels", "benchmark")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier and drop documents scoring below 0.5. Keep all documents if there are no labels."""
    return drop_low_quality(
        docs, train_on_quality_labels(docs, read_table(spark, sf_dir, "labels"))
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate spans of three lines or 50 words, keeping the first occurrence, and drop documents left empty."""
    return drop_repeated_text(docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (five-word shingles, similarity threshold 0.8)."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences, returning one row per document chunk."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", delete_repeated_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents``, keeping stage outputs in the scratch directory until the application exits."""
    return run_pipeline(spark, sf_dir, new_scratch_path(spark, "stages"))


def run_pipeline(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Run all stages on ``documents`` and return the output of the final stage.

    Each stage writes to a subdirectory of ``out_dir`` named after it, which the next stage reads back.
    A rerun skips completed stages, and raises ``OutputExistsError`` if the input has changed.
    """
    fingerprint = folder_fingerprint(spark, data_dir, INPUT_TABLES)
    fingerprint_path = f"{out_dir}/input"
    if not HadoopPath(spark, fingerprint_path).is_finished():
        publish_table(fingerprint, fingerprint_path)
    elif spark.read.parquet(fingerprint_path).first() != fingerprint.first():
        raise OutputExistsError(f"{out_dir} holds the results of other input")

    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = _run_stage(stage, docs, data_dir, f"{out_dir}/{name}")
    return docs


@clears_checkpoints
def _run_stage(
    stage: Callable[..., DataFrame], docs: DataFrame, data_dir: str, path: str
) -> DataFrame:
    spark = docs.sparkSession
    if HadoopPath(spark, path).is_finished():
        return spark.read.parquet(path)
    return publish_table(stage(spark, docs, data_dir), path)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help=f"the folder of the Parquet tables {', '.join(INPUT_TABLES)}"
    )
    parser.add_argument(
        "out_dir",
        help="the folder for the result of each stage; a stopped run goes on from it",
    )
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    run_pipeline(spark, args.data_dir, args.out_dir)
    for name, _ in STAGES:
        print(f"{name}\t{spark.read.parquet(f'{args.out_dir}/{name}').count()} rows")


if __name__ == "__main__":
    main()
