"""Read and write WARC web archives in which each record is a separate gzip member."""

from __future__ import annotations

import io
import re
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    count,
    format_string,
    length,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ranksmith.llm.expressions import null_to_empty
from ranksmith.llm.frames import store
from ranksmith.llm.warc_records import (
    RECORD_SCHEMA,
    build_empty_member,
    build_page_member,
    read_records,
)
from ranksmith.operators.common.joins import lookup_join
from ranksmith.runtime.tasks import register_pickle_by_value
from ranksmith.sources.output_folder import publishing

register_pickle_by_value(__name__)

# Approximate size of the record batches transferred between Python and Spark.
_BATCH_BYTES = 1024 * 1024


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 32 * 1024 * 1024,
    date: datetime | None = None,
) -> None:
    """Write one record per page to ``*.warc.gz`` files in ``path``, with the UTF-8 encoded ``html`` as the payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id gets a
    ``response`` record and its duplicates get ``revisit`` records. Each task rolls over to a new archive
    after about ``archive_bytes``. The output directory is published atomically. ``date`` applies to all
    records and defaults to the current time.

    A null ``html`` is written as an empty payload. A null ``url`` or ``page_id`` omits that header field,
    and null ids sort last. Ties on id are broken by URL, and rows that match in all three columns produce
    identical records. Empty input produces no archives. Other columns are ignored.
    """
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            build_page_member(page.as_py(), timestamp)
            for batch in batches
            for page in batch.to_struct_array()
        )
        for chunk in _batch_by_size(members, len):
            # Spark's text writer appends a separator to each row. Use the zero byte that ends the gzip
            # member of any record below 16 MB as that separator, so members are written byte for byte.
            content = b"".join(
                chunk
                if chunk[-1].endswith(b"\0")
                else [*chunk, build_empty_member(timestamp)]
            )
            yield pa.record_batch({"content": pa.array([content[:-1]], pa.binary())})

    with publishing(pages.sparkSession, path) as staging:
        chunks = _with_revisit_targets(pages, min_revisit_bytes).mapInArrow(
            encode_batches, "content binary"
        )
        writer = chunks.select(col("content").cast("string")).write.mode("append")
        writer.option("maxRecordsPerFile", max(1, archive_bytes // _BATCH_BYTES)).text(
            str(staging), "none", "\0"
        )
        for name in staging.names():
            if name.endswith(".txt"):
                part_file = staging.child(name)
                part_file.rename_to(
                    staging.child(
                        name.replace(".txt", ".warc.gz")
                        if part_file.size()
                        else f"_{name}"
                    )
                )


def read_warc(
    spark: SparkSession, path: str, strict: bool = False, streamed: bool = False
) -> DataFrame:
    """Read the ``*.warc.gz`` files at or below ``path``, returning one row per record. See ``RECORD_SCHEMA``.

    Each archive is read sequentially by a single task. Its members are decompressed incrementally and
    validated against their content length and their block and payload digests. ``offset`` and ``length``
    give the member's byte range. ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) describe the full
    payload even for a revisit record, whose own ``payload`` is null.

    A corrupt record has a ``problem`` and no payload, and does not affect other records. With ``strict`` it
    fails the job. By default Spark loads each archive in full, which works with any storage backend. For
    archives too large for that, ``streamed`` opens them with PyArrow, using its own file systems and credentials.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            with (
                _open(archive["path"]) if streamed else io.BytesIO(archive["content"])
            ) as stream:
                records = (
                    {"archive": archive["path"], **record}
                    for record in read_records(stream)
                )
                for chunk in _batch_by_size(
                    records, lambda record: 1024 + len(record.get("payload", b""))
                ):
                    yield pa.RecordBatch.from_pylist(chunk, schema)

    files = (
        spark.read.options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
        .format("binaryFile")
        .load(path)
    )
    records = files.select(["path"] if streamed else ["path", "content"]).mapInArrow(
        decode_batches, RECORD_SCHEMA
    )
    error_message = format_string("%s at byte %d: %s", "archive", "offset", "problem")
    return (
        records.where(assert_true(col("problem").isNull(), error_message).isNull())
        if strict
        else records
    )


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return ``(page_id, url, payload, original)``, where ``original`` is the page that a row duplicates, or null."""
    payload = null_to_empty("html").cast("binary")
    digest = unhex(sha2(payload, 256)).alias("digest")
    page_key = struct(col("page_id").isNull().alias("lacks_id"), "page_id", "url")
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        payload.alias("payload"),
        digest,
    )
    by_digest = hashed_pages.where(length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals = by_digest.agg(
        F.min(page_key).alias("first"), count("*").alias("n")
    ).where(col("n") > 1)
    original = when(page_key != col("first"), col("first")).alias("original")
    return lookup_join(hashed_pages, store(originals), "digest", "left").select(
        "page_id", "url", "payload", original
    )


def _open(path: str) -> pa.NativeFile:
    scheme, _, rest = path.partition(":")
    file_system, file_path = arrow_fs.FileSystem.from_uri(
        f"{re.sub('^s3[an]$', 's3', scheme)}:{quote(rest, safe='/:@')}"
    )
    return file_system.open_input_file(file_path)


def _batch_by_size[Item](
    items: Iterable[Item], get_size: Callable[[Item], int]
) -> Iterator[list[Item]]:
    batch, batch_bytes = [], 0
    for item in items:
        batch.append(item)
        batch_bytes += get_size(item)
        if batch_bytes >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
