"""Schemas and readers for the Parquet tables in a corpus directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from ranksmith.sources.tables import get_table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def folder_fingerprint(
    spark: SparkSession, data_dir: str, table_names: Sequence[str]
) -> DataFrame:
    """Return a one-row fingerprint of the path, size and modification time of the tables' files, without opening them."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load(
        [get_table_path(data_dir, table_name) for table_name in table_names]
    )
    return files.agg(
        bit_xor(xxhash64("path", "length", "modificationTime")).alias("fingerprint")
    )
