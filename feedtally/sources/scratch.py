"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import closing
from functools import cache

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROWS_PER_FILE = 50_000


def shared_folder(spark: SparkSession) -> str:
    """Return the directory set by `spark.checkpoint.dir`, which is optional only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _get_process_temp_dir().name


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path in this application's part of the shared folder."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_folder(spark)}/feedtally-{app_id}/{purpose}-{uuid.uuid4().hex}"


def new_local_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique local path, for tools that cannot access Hadoop file systems.

    Uses the shared directory if it is local, otherwise a temp directory deleted on process exit.
    """
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, new_scratch_path(spark, purpose)
    )
    uri = file_system.makeQualified(hadoop_path).toUri()
    if uri.getScheme() == "file":
        return uri.getPath()
    return f"{_get_process_temp_dir().name}/{hadoop_path.getName()}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and read it back, for results that are reused.

    This truncates lineage like a checkpoint, but also gives the optimizer the table's actual size.
    A checkpoint propagates a size estimate that compounds with every join in an iterative job.
    """
    return _stored(rows, new_scratch_path(rows.sparkSession, "table"))


class Scratch:
    """Context manager that holds a job's intermediate tables and deletes them on exit.

    Shuffle files are also cleaned up after each step, so peak disk usage is that of the largest
    step rather than the sum of all steps. The job's result must be written with `materialize`.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark, "work")
        self._paths: dict[DataFrame, str] = {}
        self._frees_shuffles = spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is None

    def __enter__(self) -> Scratch:
        if self._frees_shuffles:
            self._spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        return self

    def __exit__(self, *_: object) -> None:
        if self._frees_shuffles:
            self._spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)
        self._delete(self._folder)

    def table(self, rows: DataFrame, at_most: int | None = None) -> DataFrame:
        """Materialize `rows`. Pass an upper bound on the row count to avoid many small files."""
        if at_most is not None:
            # With `coalesce`, a single task would hold memory for every partition it merges.
            rows = rows.repartition(1 + at_most // _ROWS_PER_FILE)
        path = f"{self._folder}/{uuid.uuid4().hex}"
        stored_df = _stored(rows, path)
        self._paths[stored_df] = path
        return stored_df

    def release(self, *tables: DataFrame) -> None:
        """Delete tables created by `table`. Later steps must not read them."""
        for stored_df in tables:
            self._delete(self._paths.pop(stored_df))

    def _delete(self, scratch_path: str) -> None:
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, scratch_path)
        file_system.delete(hadoop_path, True)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists. Supports any file system that Spark can read."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def write_shared_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Put a small file into the shared folder and return its address."""
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, f"{new_scratch_path(spark, 'file')}/{name}"
    )
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)
    return file_system.makeQualified(hadoop_path).toString()


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the process-wide temporary directory, which is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="feedtally-", ignore_cleanup_errors=True)
