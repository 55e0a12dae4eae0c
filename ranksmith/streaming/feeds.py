"""Streaming sources backed by directories of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ranksmith.runtime.limits import choose_num_partitions
from ranksmith.runtime.locations import HadoopPath
from ranksmith.sources.output_folder import publish_table


def read_feed(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that land in ``path``, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def replay_as_stream(
    history_df: DataFrame, order_cols: list[str], path: str, num_batches: int = 3
) -> DataFrame:
    """Replay a stored table as ``num_batches`` micro-batches ordered by ``order_cols``, to backfill a job.

    The rows are written to ``path`` unchanged. The number of files per batch depends on the row count.
    """
    spark = history_df.sparkSession
    files_per_batch = choose_num_partitions(spark, history_df.count())
    publish_table(
        history_df.repartitionByRange(num_batches * files_per_batch, *order_cols), path
    )
    # The file source orders files by modification time, which is arbitrary after a parallel write.
    feed_dir = HadoopPath(spark, path)
    for position, name in enumerate(feed_dir.names(), start=1):
        feed_dir.child(name).set_modified(1000 * position)
    return read_feed(spark, path, history_df.schema, files_per_batch)
