"""Schemas and readers for the Parquet tables used by the named queries."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import shiftright

from ranksmith.runtime.locations import HadoopPath

SCHEMAS = {
    "documents": "doc_id bigint, text string",
    "corpus_lines": "file_name string, line_no bigint, line string",
    "corpus_topics": "file_name string, topic string",
    "corpus_changes": (
        "change_id bigint, file_name string, removed boolean, body string, "
        "changed_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "saved_queries": "query_id bigint, query_text string",
    "search_log": "request_id bigint, query_text string, asked_at timestamp_ntz, received_at timestamp_ntz",
    "wiki_dump": "file_name string, line_no bigint, line string",
    "wiki_edits": (
        "edit_id bigint, title string, removed boolean, body string, "
        "edited_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "xy_lines": "dataset string, line_no bigint, line string",
    "observations": (
        "obs_id bigint, series_id bigint, observed_at timestamp_ntz, "
        "y double, x1 double, x2 double, x3 double, x4 double, x5 double, x6 double"
    ),
    "application_lines": "file_name string, line_no bigint, line string",
    "applications": (
        "case_id bigint, status string, employer string, soc string, job_title string, full_time boolean, "
        "wage double, filing_year int, city string, state string"
    ),
    "application_updates": (
        "update_id bigint, case_id bigint, status string, soc string, wage double, state string, "
        "changed_at timestamp_ntz, received_at timestamp_ntz"
    ),
}

# The regression columns of ``observations``.
RESPONSE = "y"
PREDICTORS = ("x1", "x2", "x3", "x4", "x5", "x6")

# Below this many bytes per core, a table has too few row groups to use all cores.
_REPARTITION_THRESHOLD_BYTES = 16 * 1024 * 1024
_MIN_BYTES_PER_TASK = 256 * 1024


def get_table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a text table that is much more expensive to parse than to scan.

    A small table is repartitioned across the cores, with adjacent lines colocated so that partial
    aggregation stays effective. A large table already has enough input splits and is not shuffled.
    """
    df = read_table(spark, data_dir, name)
    size_bytes = HadoopPath(spark, get_table_path(data_dir, name)).size()
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = min(num_cores, math.floor(size_bytes / _MIN_BYTES_PER_TASK))
    if num_partitions <= 1 or size_bytes >= num_cores * _REPARTITION_THRESHOLD_BYTES:
        return df
    partition_keys: list[Column | str] = [df.columns[0]]
    if "line_no" in df.columns:
        partition_keys.append(shiftright("line_no", 8))
    return df.repartition(num_partitions, *partition_keys)
