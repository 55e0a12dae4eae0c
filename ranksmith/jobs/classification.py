"""Classification jobs for work permit applications.

Invalid lines and rows are written to ``_quarantine`` in the output directory, or fail the job in strict mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, explode, least, lit, md5, sequence

from ranksmith.jobs.folders import folder_job
from ranksmith.operators.classification.bayes import count_training_cases
from ranksmith.operators.classification.evaluation import MODELS, compare_classifiers
from ranksmith.operators.classification.features import (
    FEATURES,
    build_category_dictionary,
    encode_features,
    flag_invalid_wages,
    to_cases,
)
from ranksmith.operators.common.sampling import sample_n, train_test_split
from ranksmith.runtime.scratch import checkpoint, clears_checkpoints, new_scratch_path
from ranksmith.sources.formats import read_applications
from ranksmith.sources.model_store import load_bayes_model, save_bayes_model
from ranksmith.sources.output_folder import publish_table, publishing, check_output_path
from ranksmith.sources.quarantine import (
    read_quarantine,
    quarantine_invalid_rows,
    quarantine_invalid_lines,
)

_COPY_BATCH_SIZE = 2**16


@clears_checkpoints
def ingest_applications(
    spark: SparkSession, source: str, output: str, strict: bool = False
) -> DataFrame:
    """Load CSV exports into a Parquet table of typed records.

    Returns one row per record, with the rejection reason in ``problem`` for quarantined records.
    """
    with folder_job(spark, output) as staging_dir:
        valid_df = quarantine_invalid_lines(
            read_applications(spark, source), staging_dir, strict
        )
        valid_df.write.mode("append").parquet(str(staging_dir))
    rejected_df = read_quarantine(spark, output).drop("line")
    return (
        spark.read.schema(valid_df.schema)
        .parquet(output)
        .unionByName(rejected_df, allowMissingColumns=True)
    )


@clears_checkpoints
def compare_models(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    strict: bool = False,
    sample: int | None = None,
    smoothing: float = 1.0,
) -> DataFrame:
    """Train both Naive Bayes models on 70% of the records in CSV exports, and report their accuracy on the rest.

    Records have no id, so the train/test split is keyed on the raw line and duplicates land in the same split.
    Without an output directory, the report and quarantined records are deleted when the Spark application exits.
    """
    output = output or new_scratch_path(spark, "comparison")
    with folder_job(spark, output) as staging_dir:
        parsed_df = train_test_split(read_applications(spark, source), "line")
        if sample is None:
            records = quarantine_invalid_lines(parsed_df, staging_dir, strict)
        else:
            valid_df = quarantine_invalid_lines(
                parsed_df.withColumn("digest", md5("line")), staging_dir, strict
            )
            records = sample_n(
                _add_unique_key(valid_df.drop("file_name")), "key", sample
            )
        report = compare_classifiers(to_cases(records), smoothing)
        report.write.mode("append").parquet(str(staging_dir))
    return spark.read.schema(report.schema).parquet(output)


def prepare_cases(
    applications: DataFrame, key: str, output: str, strict: bool = False
) -> DataFrame:
    """Write ``(key, label, bucket, soc, state)`` for applications with a finite wage."""
    spark = applications.sparkSession
    with publishing(spark, output) as staging_dir:
        valid_df = quarantine_invalid_rows(
            flag_invalid_wages(applications), applications.columns, staging_dir, strict
        )
        cases = to_cases(valid_df).select(key, "label", *FEATURES)
        cases.write.mode("append").parquet(str(staging_dir))
    return spark.read.schema(cases.schema).parquet(output)


@clears_checkpoints
def encode_cases(cases: DataFrame, key: str, output: str) -> DataFrame:
    """Write ``(key, label, features)`` for MLlib, and save the category-to-id mapping in ``_dictionary``."""
    spark = cases.sparkSession
    with publishing(spark, output) as staging_dir:
        dictionary = checkpoint(build_category_dictionary(cases))
        dictionary.write.parquet(f"{staging_dir}/_dictionary")
        encoded_df = encode_features(cases, dictionary).select(key, "label", "features")
        encoded_df.write.mode("append").parquet(str(staging_dir))
    return spark.read.schema(encoded_df.schema).parquet(output)


@clears_checkpoints
def train_model(
    spark: SparkSession,
    applications: str,
    model: str,
    form: str = "presence",
    replace: bool = False,
    smoothing: float = 1.0,
) -> DataFrame:
    """Train Naive Bayes on an entire Parquet table of applications, and save the model."""
    check_output_path(spark, model, replace)
    fitted_model = MODELS[form](
        count_training_cases(to_cases(spark.read.parquet(applications))), smoothing
    )
    save_bayes_model(fitted_model, model, replace)
    return fitted_model.table()


def score_table(
    spark: SparkSession, applications: str, model: str, output: str
) -> DataFrame:
    """Score a Parquet table of applications with a saved model, writing finite-wage rows with their predictions."""
    applications_df = spark.read.parquet(applications)
    return score_applications(applications_df, applications_df.columns, model, output)


@clears_checkpoints
def score_applications(
    applications: DataFrame, keys: Sequence[str], model: str, output: str
) -> DataFrame:
    """Write ``(*keys, n_unknown, probability, prediction)``, using the Naive Bayes model saved at ``model``."""
    predictions = load_bayes_model(applications.sparkSession, model).predict(
        to_cases(applications)
    )
    return publish_table(
        predictions.select(*keys, "n_unknown", "probability", "prediction"), output
    )


def _add_unique_key(records: DataFrame) -> DataFrame:
    """Add a unique ``key`` (line ``digest`` plus occurrence number) so that duplicates are sampled independently."""
    counts_df = records.groupBy(*records.columns).count()
    batches_df = counts_df.withColumn(
        "first", explode(sequence(lit(1), "count", lit(_COPY_BATCH_SIZE).cast("long")))
    )
    batch_end = least(col("first") + _COPY_BATCH_SIZE - 1, "count")
    numbered_df = batches_df.withColumn("copy", explode(sequence("first", batch_end)))
    return numbered_df.select(
        *records.columns, concat_ws(":", "digest", "copy").alias("key")
    )
