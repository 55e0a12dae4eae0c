"""Shared setup for jobs that read text files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from ranksmith.runtime.locations import ManagedDirectory
from ranksmith.sources.output_folder import publishing
from ranksmith.sources.text_files import balanced_text_splits


@contextmanager
def folder_job(
    spark: SparkSession, output: str, replace: bool = False
) -> Iterator[ManagedDirectory]:
    """Yield the staging directory for ``output``, with balanced text input splits enabled inside the context."""
    with publishing(spark, output, replace) as staging_dir, balanced_text_splits(spark):
        yield staging_dir
