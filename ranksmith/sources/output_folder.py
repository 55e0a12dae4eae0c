"""Publish output directories through staging, so readers never see partial results."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ranksmith.errors import OutputExistsError
from ranksmith.runtime.locations import HadoopPath, ManagedDirectory

_log = logging.getLogger(__name__)

# File name prefixes that identify output written by Spark or by these jobs.
_OUTPUT_PREFIXES = ("part-", "_", ".")


@contextmanager
def publishing(
    spark: SparkSession, path: str, replace: bool = False
) -> Iterator[ManagedDirectory]:
    """Yield an empty staging directory and rename it to ``path`` on success.

    Fails fast if ``path`` already contains completed output, unless ``replace`` is set. An
    interrupted run leaves only a hidden staging directory, which later runs never read.

    Existing data at ``path`` is never deleted. Replaced or incomplete output is moved to a sibling
    backup named ``_<name>.earlier-<id>``, and a directory containing anything but job output is rejected.
    Staging and backup directories left by other runs are logged in a warning.
    """
    check_output_path(spark, path, replace)
    target = HadoopPath(spark, path)
    staging_dir = ManagedDirectory.new(
        spark, str(target.sibling(f"_{target.name}.staging"))
    )
    staging_dir.make_folder()
    try:
        yield staging_dir
        staging_dir.mark_finished()
        check_output_path(spark, path, replace)
    except BaseException:
        staging_dir.remove()
        raise
    if target.exists():
        target.rename_to(target.sibling(f"_{target.name}.earlier-{uuid.uuid4().hex}"))
    staging_dir.rename_to(target)
    hidden_dirs = target.sibling(".").names("_*.{staging,earlier}-*")
    if leftover_dirs := [
        name for name in hidden_dirs if name.rpartition(".")[0] == f"_{target.name}"
    ]:
        _log.warning(
            "other runs have left %s beside %s, for you to remove",
            ", ".join(leftover_dirs),
            target,
        )


def publish_table(df: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Publish ``df`` as a Parquet table and return a DataFrame that reads it back."""
    spark = df.sparkSession
    with publishing(spark, path, replace) as staging_dir:
        df.write.mode("append").parquet(str(staging_dir))
    return spark.read.schema(df.schema).parquet(path)


def check_output_path(spark: SparkSession, path: str, replace: bool = False) -> None:
    """Raise :class:`OutputExistsError` if existing data prevents publishing to ``path``."""
    target = HadoopPath(spark, path)
    if not target.exists():
        return
    if target.is_finished() and not replace:
        raise OutputExistsError(f"{target} already holds a finished result")
    unexpected_files = [
        name for name in target.names() if not name.startswith(_OUTPUT_PREFIXES)
    ]
    if unexpected_files:
        raise OutputExistsError(
            f"{target} holds files that are not job output, such as {unexpected_files[0]!r}"
        )
