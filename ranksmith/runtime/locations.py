"""Path utilities for Hadoop-compatible file systems."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def list_input_files(df: DataFrame) -> DataFrame:
    """Return one ``(uri)`` row per input file of ``df``. Unlike ``df.inputFiles()``, the listing stays in the JVM."""
    spark = df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).toDF("uri")


class HadoopPath:
    """A fully qualified path, resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        raw_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(raw_path)
        self._text: str = self._path.toString()

    def __str__(self) -> str:
        return self._text

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The path as a percent-encoded URI."""
        return self._path.toUri().toASCIIString()

    def child(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self}/{name}")

    def sibling(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self._text.rpartition('/')[0]}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def holds(self, relative_path: str) -> bool:
        return self._fs.exists(self._path.suffix(f"/{relative_path}"))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of direct children matching ``pattern``, or ``[]`` if the directory is missing."""
        if not self.exists():
            return []
        statuses = self._fs.listStatus(
            self._path, self._spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        )
        return sorted(status.getPath().getName() for status in statuses)

    def size(self) -> int:
        """Return the total size in bytes of this file or directory tree."""
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def is_finished(self) -> bool:
        return self.holds(SUCCESS_MARKER)

    def mark_finished(self) -> None:
        if not self.is_finished():
            self._fs.create(self._path.suffix(f"/{SUCCESS_MARKER}")).close()

    def set_modified(self, epoch_millis: int) -> None:
        self._fs.setTimes(self._path, epoch_millis, -1)

    def rename_to(self, target: HadoopPath) -> None:
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")


class ManagedDirectory(HadoopPath):
    """A directory created by the current run. Only managed directories can be deleted."""

    @classmethod
    def new(cls, spark: SparkSession, prefix: str) -> ManagedDirectory:
        """Return a unique path made of ``prefix`` and a random ID, without creating the directory."""
        return cls(spark, f"{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)


def get_checkpoint_dirs(df: DataFrame) -> list[str]:
    """Return the checkpoint directories that ``df`` reads from."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    checkpoint_dirs = []
    for scan in (leaves.apply(i) for i in range(leaves.size())):
        if scan.nodeName() != "LogicalRDD":
            continue
        rdd = scan.rdd()
        while not rdd.isCheckpointed() and rdd.dependencies().size() == 1:
            rdd = rdd.dependencies().head().rdd()
        if rdd.getCheckpointFile().isDefined():
            checkpoint_dirs.append(rdd.getCheckpointFile().get())
    return checkpoint_dirs
