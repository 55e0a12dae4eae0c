"""Checkpoints and scratch storage for intermediate results that must survive executor loss.

All data is written under the shared directory configured by ``spark.checkpoint.dir``, and is
deleted no later than application exit.
"""

from __future__ import annotations

import tempfile
from collections import deque
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from functools import wraps
from typing import Any, ParamSpec, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from ranksmith.errors import ConfigurationError
from ranksmith.runtime.limits import can_broadcast
from ranksmith.runtime.locations import ManagedDirectory, get_checkpoint_dirs

Arguments = ParamSpec("Arguments")
Result = TypeVar("Result")

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Per-row overhead in a broadcast hash table, excluding field data.
_ROW_OVERHEAD_BYTES = 48
_OBSERVATION_NAME = "ranksmith.measure"

_run_dirs: dict[str, str] = {}
_job_checkpoints: ContextVar[list[ManagedDirectory] | None] = ContextVar(
    "job_checkpoints", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or checkpoint_dir
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise ConfigurationError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="ranksmith-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this run's scratch directory, which is deleted on application exit."""
    shared_dir = get_shared_dir(spark)
    if shared_dir not in _run_dirs:
        run_dir = ManagedDirectory.new(spark, f"{shared_dir}/ranksmith")
        run_dir.make_folder()
        run_dir.remove_at_exit()
        _run_dirs[shared_dir] = str(run_dir)
    return str(ManagedDirectory.new(spark, f"{_run_dirs[shared_dir]}/{label}"))


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as a reliable checkpoint and truncate its lineage."""
    get_shared_dir(frame.sparkSession)
    checkpointed_df = frame.checkpoint()
    for directory in get_checkpoint_dirs(checkpointed_df):
        _register_cleanup(ManagedDirectory(frame.sparkSession, directory))
    return checkpointed_df


def clears_checkpoints(job: Callable[Arguments, Result]) -> Callable[Arguments, Result]:
    """Decorate ``job`` to delete its checkpoints when it ends, except those that its result depends on."""

    @wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        created_dirs, result = [], None
        token = _job_checkpoints.set(created_dirs)
        try:
            result = job(*args, **kwargs)
            return result
        finally:
            _job_checkpoints.reset(token)
            referenced_dirs = (
                get_checkpoint_dirs(result) if isinstance(result, DataFrame) else []
            )
            for directory in created_dirs:
                if any(path.endswith(f"/{directory.name}") for path in referenced_dirs):
                    _register_cleanup(directory)
                else:
                    directory.remove()

    return wrapper


def _register_cleanup(directory: ManagedDirectory) -> None:
    created_dirs = _job_checkpoints.get()
    if created_dirs is None:
        directory.remove_at_exit()
    else:
        created_dirs.append(directory)


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized DataFrame with its row count, estimated in-memory size and observed aggregates."""

    frame: DataFrame
    rows: int
    size: int
    totals: Mapping[str, Any]

    @property
    def fits_broadcast(self) -> bool:
        return can_broadcast(self.frame.sparkSession, self.size)

    def like(self, frame: DataFrame) -> MaterializedTable:
        """Wrap a filtered or renamed version of this table, reusing its statistics as upper bounds."""
        return replace(self, frame=frame)

    def view(self, transform: Callable[[DataFrame], DataFrame]) -> MaterializedTable:
        return self.like(transform(self.frame))

    def renamed(self, **new_names: str) -> MaterializedTable:
        return self.view(
            lambda frame: frame.toDF(
                *(new_names.get(name, name) for name in frame.columns)
            )
        )


def measure(frame: DataFrame, **totals: Column) -> MaterializedTable:
    """Checkpoint ``frame``, computing its row count, size and the ``totals`` aggregates in the same pass."""
    row_size_expr = " + ".join(
        [
            f"{_ROW_OVERHEAD_BYTES}L",
            *(_build_field_size_expr(field, "") for field in frame.schema),
        ]
    )
    metric_exprs = [
        expr("count(1)"),
        expr(f"coalesce(sum({row_size_expr}), 0)"),
        *totals.values(),
    ]
    observed_df = frame.observe(_OBSERVATION_NAME, *metric_exprs)
    checkpointed_df = checkpoint(observed_df)
    # An Observation object would wait for a listener event, which a busy application may drop, and
    # in Spark 4.1 it leaves the session unserializable, which breaks MLlib models in that session.
    metrics = (
        observed_df._jdf.queryExecution().observedMetrics().apply(_OBSERVATION_NAME)
    )
    num_rows, size_bytes, *values = (metrics.get(i) for i in range(len(metric_exprs)))
    return MaterializedTable(
        checkpointed_df, num_rows, size_bytes, dict(zip(totals, values, strict=True))
    )


@contextmanager
def cached(table: MaterializedTable) -> Iterator[MaterializedTable]:
    """Cache ``table`` for repeated reads within the context. Lost partitions are reloaded from storage."""
    table.frame.persist()
    try:
        yield table
    finally:
        table.frame.unpersist()


class IterationCheckpoints:
    """Checkpoints for a loop with an unbounded number of iterations. Only the latest two are retained."""

    def __init__(self) -> None:
        self._kept: deque[ManagedDirectory] = deque()

    def save(self, frame: DataFrame, **totals: Column) -> MaterializedTable:
        """Checkpoint ``frame`` like :func:`measure`, but drop the size estimate inherited from its query plan.

        With a self-join, the estimate is squared on every iteration until query planning stalls.
        """
        spark = frame.sparkSession
        state = measure(frame, **totals)
        self._kept.extend(
            ManagedDirectory(spark, directory)
            for directory in get_checkpoint_dirs(state.frame)
        )
        if len(self._kept) > 2:
            self._kept.popleft().remove()
        jdf = state.frame._jdf.toDF()
        return state.like(
            DataFrame(
                spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
            )
        )


def _build_field_size_expr(field: StructField, prefix: str) -> str:
    """Build a SQL expression that estimates the in-memory size of a ``field`` value in bytes."""
    column_ref = prefix + "`" + field.name.replace("`", "``") + "`"
    data_type = field.dataType
    if isinstance(data_type, StructType) and len(
        {name.lower() for name in data_type.names}
    ) == len(data_type):
        return " + ".join(
            [
                "16",
                *(
                    _build_field_size_expr(subfield, f"{column_ref}.")
                    for subfield in data_type
                ),
            ]
        )
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({column_ref}), 0)"
    if isinstance(data_type, AtomicType):
        return "8"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"24 + 8L * coalesce(array_size({column_ref}), 0)"
    return f"24 + 8L * coalesce(octet_length(cast({column_ref} AS string)), 0)"
