"""Size thresholds for choosing execution plans. They affect how a result is computed, never the result itself."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class ConfigurableLimit:
    """An integer limit that can be overridden in the session config."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum measured size of a table that can be broadcast.
BROADCAST_BYTES = ConfigurableLimit("spark.ranksmith.broadcastBytes", 32 * 1024 * 1024)

# Keys with more rows than this are treated as skewed and split across tasks.
HOT_KEY_ROWS = ConfigurableLimit("spark.ranksmith.hotKeyRows", 200_000)

# Target maximum rows per partition in iterative jobs.
PARTITION_ROWS = ConfigurableLimit("spark.ranksmith.partitionRows", 4_000_000)

# Input bytes per word count task.
COUNTING_BYTES = ConfigurableLimit("spark.ranksmith.countingBytes", 4 * 1024 * 1024)

# Below this row count, task startup overhead exceeds the processing time.
_MIN_ROWS_PER_TASK = 20_000


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes, or a negative value if broadcast joins are disabled.

    Unless ``BROADCAST_BYTES`` is set explicitly, it is capped by the session's auto-broadcast threshold.
    """
    limit = BROADCAST_BYTES.of(spark)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None)
    if threshold is None:
        return limit
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    threshold_bytes = int(number) * 1024 ** ["", *"kmgtp"].index(unit)
    return (
        limit
        if threshold_bytes >= 0 and spark.conf.get(BROADCAST_BYTES.setting, None)
        else min(limit, threshold_bytes)
    )


def can_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    return size_bytes <= get_broadcast_limit(spark)


def choose_num_partitions(spark: SparkSession, num_rows: int) -> int:
    """Choose a partition count that uses the available cores while avoiding oversized or tiny partitions."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(num_rows / _MIN_ROWS_PER_TASK)
    )
    return max(1, parallelism, math.ceil(num_rows / PARTITION_ROWS.of(spark)))


def get_input_file_bytes(df: DataFrame) -> int:
    """Return the total size of the input files of ``df``, reusing Spark's existing file listing."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        source.relation().sizeInBytes()
        for source in sources
        if _is_file_relation(source)
    )


def _is_file_relation(source) -> bool:
    return (
        source.nodeName() == "LogicalRelation"
        and source.relation().getClass().getSimpleName() == "HadoopFsRelation"
    )
