"""Checkpoints and scratch tables on shared storage, so intermediate data survives executor loss."""

import contextlib
import functools
import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from sunledger.session import is_local, using_settings
from sunledger.sources.filesystem import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Once a table is written, its upstream shuffle files can be deleted without waiting for garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Materializer = Callable[[DataFrame], DataFrame]


@functools.cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    """Return this process's temporary directory, which Python removes on exit."""
    return tempfile.TemporaryDirectory(prefix="sunledger-", ignore_cleanup_errors=True)


@functools.cache
def _warn_shared_mount_required(folder: str) -> None:
    logging.getLogger(__name__).warning(
        "%s is a local path: every executor must mount the same folder there", folder
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate data, which is the checkpoint directory if one is configured.

    Otherwise, fall back to a folder in the user's home on the session's default file system. If that is
    the local disk, a local session uses a temporary directory and any other session raises ``RuntimeError``.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        if not is_local(spark) and Location(spark, checkpoint_dir).is_on_local_disk():
            _warn_shared_mount_required(checkpoint_dir)
        return checkpoint_dir.rstrip("/")
    default_location = Location(spark, "sunledger-work")
    if not default_location.is_on_local_disk():
        return default_location.qualified()
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return _get_process_temp_dir().name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_to_shared_folder(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, truncating the lineage."""
    spark_context = rows.sparkSession.sparkContext
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def stored_at(path: str, rows: DataFrame) -> DataFrame:
    """Write a new compressed Parquet table, clean up its upstream shuffle files, and return a scan of it."""
    with using_settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` like ``checkpoint_to_shared_folder``, but as compressed Parquet to allow column pruning."""
    return stored_at(new_scratch_path(rows.sparkSession, "table"), rows)


@contextlib.contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer like ``stored`` whose tables are deleted when the context exits."""
    folder = new_scratch_path(spark, "temporary")
    try:
        yield lambda rows: stored_at(f"{folder}/{uuid.uuid4().hex}", rows)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
