"""Helpers for Hadoop-compatible file systems and for staging tables in shared cluster storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# Prefixes of the entries that a completed or interrupted Spark write leaves in its directory.
_SPARK_FILE_PREFIXES = ("part-", "_SUCCESS", "_temporary", "__magic", ".spark-staging-")


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def ensure_dir(spark: SparkSession, folder: str) -> str:
    """Create a directory if it does not exist, and return its fully qualified URI."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    return file_system.resolvePath(hadoop_path).toUri().toASCIIString()


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    # Join the paths in the JVM, as fetching them individually takes three Py4J calls per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)


def safe_overwrite_writer(rows: DataFrame, folder: str) -> DataFrameWriter:
    """Return an overwrite-mode writer after checking that ``folder`` holds only previous output.

    Spark's overwrite mode would clear any directory passed by mistake, including the input.
    """
    names = list_dir(rows.sparkSession, folder)
    if unexpected := [
        name for name in names if not name.startswith(_SPARK_FILE_PREFIXES)
    ]:
        raise FileExistsError(
            f"{folder} is not an earlier output: it holds {unexpected[0]}"
        )
    if names and set(names) & {path.rpartition("/")[2] for path in rows.inputFiles()}:
        raise FileExistsError(f"{folder} cannot be replaced: it holds the input")
    return rows.write.mode("overwrite")


def create_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file, failing if it already exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_file(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def enable_checkpoints(spark: SparkSession) -> None:
    """Ensure that a checkpoint directory is set, which long fits need to truncate lineage.

    The directory comes from the cluster config. Only local mode may fall back to a temporary
    directory, which is deleted when the application exits.
    """
    context = spark.sparkContext
    if context.getCheckpointDir():
        return
    folder = spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="reachcast-")
        _remove_at_exit(spark, folder)
    context.setCheckpointDir(folder)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory that all executors can access and that survives executor loss."""
    enable_checkpoints(spark)
    folder = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    return folder.rstrip("/")


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


class ManagedDir:
    """A new directory at ``prefix`` plus a random suffix. Only such directories can be removed."""

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self.path = f"{prefix}-{uuid.uuid4().hex}"
        self._file_system, self._made = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._made)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._made, True)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new directory in shared storage for intermediate tables, and delete it on exit."""
    scratch_dir = ManagedDir(spark, f"{get_shared_dir(spark)}/scratch")
    try:
        yield scratch_dir.path
    finally:
        scratch_dir.remove()


def stage(rows: DataFrame, scratch: str | None = None) -> DataFrame:
    """Materialize an expensive DataFrame to Parquet and read it back, so it survives executor loss.

    The staged files last as long as ``scratch`` or, without one, until the application exits.
    """
    spark = rows.sparkSession
    path = f"{scratch or get_shared_dir(spark)}/stage-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    if scratch is None:
        _remove_at_exit(spark, path)
    return spark.read.schema(rows.schema).parquet(path)


def _remove_at_exit(spark: SparkSession, own_folder: str) -> None:
    file_system, hadoop_path = _get_fs_and_path(spark, own_folder)
    file_system.deleteOnExit(hadoop_path)
