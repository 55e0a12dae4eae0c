"""SparkSession creation and temporary config overrides."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Lets Spark delete a checkpoint once no DataFrame refers to it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression doubles the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One iteration or micro-batch generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "ranksmith",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. These settings do not affect query results."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Override SQL settings within the context and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def default_settings(
    spark: SparkSession, settings: Mapping[str, str | int | bool]
) -> AbstractContextManager[None]:
    """Apply ``settings`` like :func:`session_settings`, skipping keys already set in the session."""
    defaults = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    return session_settings(spark, defaults)


def sketch_aggregation_threshold(
    spark: SparkSession, num_groups: int
) -> AbstractContextManager[None]:
    """Let each task hash-aggregate sketches for up to ``num_groups`` groups.

    By default, Spark falls back to sort-based aggregation at 128 groups, sorting the task's entire input.
    """
    return default_settings(
        spark, {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": num_groups}
    )
