"""Export a DataFrame of lines as named text files."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    collect_list,
    concat,
    lit,
    shiftright,
    sort_array,
    struct,
)

from ranksmith.runtime.locations import HadoopPath
from ranksmith.sources.output_folder import publishing

# Each chunk covers at most 2**12 consecutive line numbers.
_CHUNK_BITS = 12
_BUFFER_BYTES = 64 * 1024


def write_line_files(lines_df: DataFrame, path: str) -> None:
    """Write ``(file name, line number, line)`` rows as one file per name, with LF-terminated lines.

    Null lines are skipped, so a name with only null lines produces an empty file. Lines are sorted
    and concatenated into chunks in parallel; the task that writes a file only streams its chunks.
    """
    numbered_df = lines_df.toDF("name", "line_no", "line")
    terminated_line = struct("line_no", concat("line", lit("\n")).alias("line"))
    chunks_df = (
        numbered_df.groupBy("name", shiftright("line_no", _CHUNK_BITS).alias("chunk"))
        .agg(
            array_join(sort_array(collect_list(terminated_line))["line"], "")
            .cast("binary")
            .alias("content")
        )
        .repartition("name")
        .sortWithinPartitions("name", "chunk")
    )
    with publishing(lines_df.sparkSession, path) as staging_dir:
        _stream_to_files(chunks_df, staging_dir)


def _stream_to_files(chunks_df: DataFrame, output_dir: HadoopPath) -> None:
    """Append each row's ``content`` to the file ``name``. A file's rows must be sorted within a single partition.

    Uses PyArrow because Spark's built-in writers do not support custom file names.
    """
    output_dir.make_folder()
    output_uri = re.sub(r"^s3[an]:", "s3:", output_dir.uri)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = arrow_fs.FileSystem.from_uri(output_uri)
        # Write to a temporary file and rename it when complete, so failed or duplicate task attempts are safe.
        temp_path = f"{path}/.attempt-{TaskContext.get().taskAttemptId()}"
        rows = (
            row
            for batch in batches
            for row in zip(
                *(column.to_pylist() for column in batch.columns), strict=True
            )
        )
        files_written = 0
        for name, file_rows in groupby(rows, key=itemgetter(0)):
            if not name or "/" in name or name[0] in "._":
                raise ValueError(f"{name!r} is not the base name of a visible file")
            with file_system.open_output_stream(
                temp_path, compression=None, buffer_size=_BUFFER_BYTES
            ) as sink:
                for _, content in file_rows:
                    sink.write(content)
            file_system.move(temp_path, f"{path}/{name}")
            files_written += 1
        yield pa.record_batch({"files": pa.array([files_written], pa.int64())})

    chunks_df.select("name", "content").mapInArrow(
        write_partition, "files bigint"
    ).write.format("noop").mode("append").save()
