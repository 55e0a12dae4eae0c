"""Helpers shared by the tests."""

import math
from contextlib import contextmanager, suppress
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql.classic.dataframe import DataFrame

from ranksmith.operators.common.small import create_small_dataframe
from ranksmith.sources.tables import SCHEMAS, get_table_path

# Lower the size thresholds and disable broadcast joins so tiny inputs exercise the large-scale plans.
LARGE_SCALE_CONF = {
    "spark.ranksmith.hotKeyRows": 8,
    "spark.ranksmith.partitionRows": 150,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
}


def frame(spark, schema, rows):
    return create_small_dataframe(spark, rows, schema)


def collect_rows(df):
    """Collect the rows of a DataFrame as plain tuples."""
    table = df.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def collect_as_dict(df):
    """Collect a two-column DataFrame as a dictionary, asserting that its keys are unique."""
    rows = collect_rows(df)
    assert len(dict(rows)) == len(rows)
    return dict(rows)


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two collections of rows are equal, ignoring order, with a relative tolerance for floats."""

    def sort_key(row):
        exact_values = [
            repr(value)
            for value in row
            if not (isinstance(value, float) and math.isfinite(value))
        ]
        return exact_values, [
            math.inf if math.isnan(value) else value
            for value in row
            if isinstance(value, float)
        ]

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(
                left, right, rel_tol=tolerance, abs_tol=tolerance * 1e-3
            )
        return left == right

    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=sort_key
    )
    expected = sorted(
        collect_rows(expected) if isinstance(expected, DataFrame) else expected,
        key=sort_key,
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if Path(get_table_path(data_dir, name)).exists():
                connection.read_parquet(get_table_path(data_dir, name)).create_view(
                    name
                )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df, data_dir, sql):
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(df, expected, tolerance=1e-7)


def write_files(folder, files):
    """Create ``folder`` and write the given ``{name: text}`` files without newline translation."""
    folder.mkdir(parents=True)
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def read_output_lines(folder):
    """Return the lines of a text output folder, reading its part files in name order."""
    text = "".join(
        part.read_bytes().decode() for part in sorted(Path(folder).glob("part-*"))
    )
    return text.split("\n")[:-1]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def watching_checkpoints(inspect):
    """Call ``inspect`` with the physical plan before each checkpoint, since checkpointing truncates the lineage."""
    original_checkpoint = DataFrame.checkpoint

    def inspect_and_checkpoint(df):
        inspect(get_physical_plan(df))
        return original_checkpoint(df)

    with patch.object(DataFrame, "checkpoint", inspect_and_checkpoint):
        yield


def measure_shuffle_bytes(spark, job):
    """Run ``job`` in a local session and return the total size in bytes of the shuffle files it writes."""
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    baseline_shuffle_id = spark.sparkContext._jsc.sc().newShuffleId()
    file_sizes = {}

    def record_file_sizes(_=None):
        for local_dir in local_dirs:
            for file in Path(local_dir).glob("*/shuffle_*.data"):
                if int(file.name.split("_")[1]) > baseline_shuffle_id:
                    with suppress(FileNotFoundError):
                        file_sizes[file.name] = file.stat().st_size

    # Spark cleans up shuffle files that are no longer needed, so record their sizes at every checkpoint.
    with watching_checkpoints(record_file_sizes):
        job()
    record_file_sizes()
    return sum(file_sizes.values())
