"""Feature preparation, training and scoring queries for work permit applications."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unwrap_udt

from ranksmith.jobs import classification as jobs
from ranksmith.operators.classification import (
    bayes,
    evaluation,
    features,
    validation,
    wages,
)
from ranksmith.operators.classification.logistic import predict_logistic
from ranksmith.operators.common import sampling
from ranksmith.plans.inputs import (
    export_as_text_files,
    load_cases,
    load_split_cases,
    compute_training_counts,
)
from ranksmith.runtime.scratch import new_scratch_path
from ranksmith.sources.model_store import save_bayes_model
from ranksmith.sources.tables import read_table


def application_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV exports as typed records, with a rejection reason for every invalid line."""
    source_dir = export_as_text_files(spark, data_dir, "application_lines")
    return jobs.ingest_applications(
        spark, source_dir, new_scratch_path(spark, "records")
    )


def classifier_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both Naive Bayes models from CSV exports and compare their accuracy on one 70/30 split."""
    return jobs.compare_models(
        spark, export_as_text_files(spark, data_dir, "application_lines")
    )


def label_and_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare applications for training with a label, a wage bucket and non-null categories."""
    return jobs.prepare_cases(
        read_table(spark, data_dir, "applications"),
        "case_id",
        new_scratch_path(spark, "cases"),
    )


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a dense, deterministic ID to every category of every feature."""
    return features.build_category_dictionary(load_cases(spark, data_dir))


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each case's one-hot vector and return its size and three non-zero indices."""
    encoded_df = jobs.encode_cases(
        load_cases(spark, data_dir), "case_id", new_scratch_path(spark, "vectors")
    )
    vector = unwrap_udt("features")
    index_cols = (
        vector["indices"][i].alias(f"{name}_pos")
        for i, name in enumerate(features.FEATURES)
    )
    return encoded_df.select(
        "case_id", "label", vector["size"].alias("width"), *index_cols
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign applications to a 70/30 train/test split that is deterministic across clusters."""
    return sampling.train_test_split(
        read_table(spark, data_dir, "applications").select("case_id"), "case_id"
    )


def sample_applications(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = (sampling.SAMPLE_SIZE, 200),
) -> DataFrame:
    """Draw reproducible uniform samples of exactly the given sizes."""
    applications = read_table(spark, data_dir, "applications").select(
        "case_id", "status", "soc", "wage", "state"
    )
    samples = (
        sampling.sample_n(applications, "case_id", n).select(
            lit(n).alias("sample_size"), "*"
        )
        for n in sizes
    )
    return reduce(DataFrame.unionByName, samples)


def wage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wage percentiles per occupation and overall, to check that the wage buckets suit the data."""
    return wages.wage_quantiles(read_table(spark, data_dir, "applications"))


def class_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of the training set, the baseline for interpreting accuracy."""
    return bayes.class_priors(
        load_split_cases(spark, data_dir).filter(col("side") == "train")
    )


def feature_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training cases per label and category, including zero counts."""
    return bayes.feature_class_counts(compute_training_counts(spark, data_dir))


def presence_bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit presence Naive Bayes and return its priors and likelihoods."""
    return bayes.fit_presence_nb(compute_training_counts(spark, data_dir)).table()


def multinomial_bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit multinomial Naive Bayes and return its priors and likelihoods."""
    return bayes.fit_multinomial_nb(compute_training_counts(spark, data_dir)).table()


def presence_bayes_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the presence model's prediction and both class scores for every held-out case."""
    model = bayes.fit_presence_nb(compute_training_counts(spark, data_dir))
    predictions = model.predict(
        load_split_cases(spark, data_dir).filter(col("side") == "test")
    )
    return predictions.select(
        "case_id", "label", "log_score_0", "log_score_1", "prediction"
    )


def multinomial_bayes_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the multinomial model, then score every case update with the saved model."""
    model_path = new_scratch_path(spark, "bayes-model")
    save_bayes_model(
        bayes.fit_multinomial_nb(compute_training_counts(spark, data_dir)), model_path
    )
    updates = (
        read_table(spark, data_dir, "application_updates")
        .drop("changed_at", "received_at")
        .distinct()
    )
    return jobs.score_applications(
        updates,
        ["update_id", "case_id"],
        model_path,
        new_scratch_path(spark, "predictions"),
    )


def classifier_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrices for both models and a majority-class baseline."""
    return evaluation.compute_confusion_metrics(load_split_cases(spark, data_dir))


def classifier_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC and log loss for both models on the held-out cases."""
    return evaluation.compute_ranking_metrics(load_split_cases(spark, data_dir))


def smoothing_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-fold cross-validation accuracy of presence Naive Bayes for several smoothing values."""
    return validation.cross_validate_smoothing(
        sampling.with_fold(load_cases(spark, data_dir), "case_id")
    )


def bayes_yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each filing year with a model trained on all earlier years."""
    return validation.backtest(load_cases(spark, data_dir), "filing_year")


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression probability for every held-out case."""
    return predict_logistic(load_split_cases(spark, data_dir)).select(
        "case_id", "label", "probability"
    )
