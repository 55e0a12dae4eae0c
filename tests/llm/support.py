"""Shared helpers for the corpus operator tests. All texts are synthetic."""

import re

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from ranksmith.llm.tables import SCHEMAS
from ranksmith.sources.tables import get_table_path
from tests.support import assert_same_rows, frame

# Names of the operators' intermediate columns, which may collide with the caller's columns.
CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "node",
    "value",
    "words",
    "lines",
    "count",
    "draw",
    "digest",
    "a.b",
)


def documents(spark, rows):
    return frame(spark, "doc_id bigint, text string", rows).repartition(3)


def add_conflicting_columns(df, *extra_columns):
    return df.select(
        "*",
        *(lit("own").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng, count):
    return [f"w{rng.randrange(10**6)}" for _ in range(count)]


def collect_records(df):
    return df.toArrow().to_pylist()


def read_table_records(data_dir, name):
    return pq.read_table(get_table_path(data_dir, name)).to_pylist()


def assert_matches_sql(result_df, data_dir, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(get_table_path(data_dir, name)).create_view(name)
        expected = connection.sql(sql)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())
