"""Helpers for creating and running streaming queries.

The jobs in this package return a ``DataStreamWriter`` that checkpoints to the job's output folder. Each
micro-batch makes one atomic, idempotent commit, so a restarted job neither loses nor duplicates input.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from sunledger.session import using_settings, get_unset_settings
from sunledger.sources.tables import write_parquet
from sunledger.workspace import new_scratch_path

FILES_PER_BATCH = 1000

# A partition that gains a folder per micro-batch is compacted into one folder after this many.
COMPACT_AFTER = 32

# Without a watermark, aggregation state is never evicted, so it must be kept off the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def watch_folder(
    spark: SparkSession, folder: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Read the Parquet files arriving in a folder as a stream with a fixed schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay(
    spark: SparkSession, path: str, schema: StructType | str, n_batches: int = 3
) -> DataFrame:
    """Replay an existing Parquet table as a test stream of about ``n_batches`` batches, or more if it is large.

    The file source reads whole files, so the table is first split into one file per batch and task in a scratch
    folder. To backfill directly from a table's files, use ``watch_folder``.
    """
    source_df = spark.read.schema(schema).parquet(path)
    staging_path = new_scratch_path(spark, "replay")
    rows_per_file = math.ceil(
        source_df.count() / (n_batches * max(source_df.rdd.getNumPartitions(), 1))
    )
    write_parquet(source_df, staging_path, maxRecordsPerFile=str(rows_per_file))
    n_files = len(spark.read.schema(schema).parquet(staging_path).inputFiles())
    return watch_folder(
        spark,
        staging_path,
        schema,
        min(max(math.ceil(n_files / n_batches), 1), FILES_PER_BATCH),
    )


def foreach_batch_writer(
    df: DataFrame, folder: str, process_batch: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` with each batch's new rows, or an aggregation's updated rows."""
    writer = df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{folder}/_progress"
    )
    return writer.foreachBatch(lambda batch, _: process_batch(batch))


def start(
    spark: SparkSession, writer: DataStreamWriter, interval: str | None = None
) -> StreamingQuery:
    """Start a query that triggers every ``interval``. Without one, it processes the available input and stops."""
    # Default to one state partition per core: each writes files in every batch, and Spark cannot coalesce them.
    shuffle_defaults = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    settings = get_unset_settings(spark, _STATE_DEFAULTS | shuffle_defaults)
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    # A streaming query copies the session's settings when it starts.
    with using_settings(spark, settings):
        return triggered_writer.start()


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Run a job over all input that has arrived since it last ran."""
    start(spark, writer).awaitTermination()
