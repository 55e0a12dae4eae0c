"""Readers for a directory of UTF-8 text files, each identified by its base name.

LF, CRLF and CR are line terminators. All other bytes, including a byte order mark (BOM), are
treated as text regardless of the file name. Extensions such as ``.gz`` imply compression only when
``spark.ranksmith.decompress`` is enabled. Names starting with ``.`` or ``_`` are ignored. Any other
file is either read or raises an error; it is never silently skipped.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring_index,
    url_decode,
    when,
)

from ranksmith.errors import MalformedInputError
from ranksmith.runtime.locations import HadoopPath, list_input_files
from ranksmith.runtime.session import default_settings

DECOMPRESS_SETTING = "spark.ranksmith.decompress"

# Hadoop's default local file system looks for a checksum file next to each file, and cannot build
# its path if the file name contains a colon. Other file systems are not affected by these options.
_LOCAL_FILES_WITHOUT_CHECKSUMS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_SMALL_FILE_BYTES = 4 * 1024 * 1024
_COMPRESSED_SUFFIX_PATTERN = r"(?i)\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\z"
_LINE_PATTERN = r"(?!\z)([^\r\n]*+)(?:\r\n?|\n)?"


def balanced_text_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager within which scans give each task a similar amount of text.

    Spark's default file open cost is 4 MB, which turns a directory of small files into thousands of
    nearly empty tasks.
    """
    return default_settings(spark, {"spark.sql.files.openCostInBytes": 16 * 1024})


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(file_name, line)`` for every line of the file or directory at ``path``."""
    return _read_lines_and_file_names(spark, path)[0]


def read_document_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(doc, text)`` with one row per line, treating each file as a document."""
    return read_lines(spark, path).toDF("doc", "text")


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Return the rows of :func:`read_document_lines` plus one null-text row per file, to include empty files.

    Zero-byte files appear only in the file listing that Spark builds to plan the scan.
    """
    lines_df, file_names_df = _read_lines_and_file_names(spark, path)
    return lines_df.unionByName(file_names_df, allowMissingColumns=True).toDF(
        "doc", "text"
    )


def _read_lines_and_file_names(
    spark: SparkSession, path: str
) -> tuple[DataFrame, DataFrame]:
    """Return the ``(file_name, line)`` rows and the ``(file_name)`` listing for ``path``.

    Small files are read whole and then split, which is faster than creating a line reader for each.
    Large files are read line by line, in as many tasks as needed, unless the line reader would alter
    their content. Those are also read whole, which Spark does not support above 2 GB.
    """
    files_df = _scan(spark, path, "binaryFile")
    file_names_df = _validate_file_names(list_input_files(files_df), path)
    is_large = col("_metadata.file_size") > _SMALL_FILE_BYTES
    has_compressed_suffix = col("_metadata.file_name").rlike(_COMPRESSED_SUFFIX_PATTERN)
    is_compressed = has_compressed_suffix & lit(
        spark.conf.get(DECOMPRESS_SETTING, "false").lower() == "true"
    )

    def split_lines(binary_df: DataFrame) -> DataFrame:
        lines = regexp_extract_all(col("content").cast("string"), lit(_LINE_PATTERN), 1)
        return binary_df.select(_decode_file_name(), "content").select(
            "file_name", explode(lines).alias("line")
        )

    if files_df.filter(is_large | is_compressed).select("path").first() is None:
        return split_lines(files_df), file_names_df
    is_large_text = is_large & ~has_compressed_suffix
    use_line_reader = is_compressed | (
        is_large_text
        & ~col("_metadata.file_name").isin(
            _find_files_with_bom(spark, path, is_large_text)
        )
    )
    text_df = (
        _scan(spark, path, "text")
        .filter(use_line_reader)
        .select(_decode_file_name(), col("value").alias("line"))
    )
    return text_df.union(split_lines(files_df.filter(~use_line_reader))), file_names_df


def _find_files_with_bom(
    spark: SparkSession, path: str, file_filter: Column
) -> list[str]:
    """Return the names of the files matching ``file_filter`` that may start with a BOM.

    With the BOM's second byte as the line separator, such a file yields the BOM's first byte as a record.
    """
    records_df = _scan(spark, path, "text", lineSep="\xbb", encoding="ISO-8859-1")
    first_split_df = records_df.filter(file_filter).filter(
        col("_metadata.file_block_start") == 0
    )
    bom_df = first_split_df.filter(col("value").cast("binary") == lit(b"\xef"))
    return [
        name for (name,) in bom_df.select("_metadata.file_name").distinct().collect()
    ]


def _validate_file_names(uris_df: DataFrame, path: str) -> DataFrame:
    """Return ``(file_name)`` for the listed files, raising on incomplete copies or duplicate names."""
    incomplete_copies = HadoopPath(uris_df.sparkSession, path).names("[!._]*._COPYING_")
    if incomplete_copies:
        raise MalformedInputError(
            f"{incomplete_copies[0]!r} in {path} is named as an unfinished copy, and cannot be read"
        )
    base_name = substring_index("uri", "/", -1)
    folders_df = uris_df.select(
        left("uri", length("uri") - length(base_name)).alias("folder")
    )
    first_row = folders_df.first()
    if first_row and folders_df.filter(col("folder") != first_row.folder).first():
        duplicate = (
            uris_df.groupBy(_decode_file_name(base_name))
            .count()
            .filter(col("count") > 1)
            .first()
        )
        if duplicate:
            raise MalformedInputError(
                f"several files below {path} are named {duplicate.file_name!r}"
            )
    return uris_df.select(_decode_file_name(base_name))


def _scan(
    spark: SparkSession, path: str, file_format: str, **options: str
) -> DataFrame:
    reader = spark.read.options(
        recursiveFileLookup=True, **_LOCAL_FILES_WITHOUT_CHECKSUMS, **options
    )
    return reader.format(file_format).load(path)


def _decode_file_name(encoded: Column | None = None) -> Column:
    # Spark reports URI-encoded names, in which a plus sign is literal and must not be decoded as a space.
    encoded = col("_metadata.file_name") if encoded is None else encoded
    decoded = url_decode(replace(encoded, lit("+"), lit("%2B")))
    return when(encoded.contains("%"), decoded).otherwise(encoded).alias("file_name")
