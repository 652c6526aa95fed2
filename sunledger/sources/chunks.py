"""A store split into numbered, size-limited chunks for easy upload to object storage.

Each chunk is either ``chunk-N/records.parquet`` or the SequenceFile ``chunk-N``. Tasks write their chunks to the
final paths through ``pyarrow.fs``, and task retries are idempotent. The store is committed once the
``_chunks.json`` marker records its format and chunk count.
"""

import itertools
import json
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract
from pyspark.sql.types import StructType

from sunledger.errors import DataError
from sunledger.schemas import RECORD_FIELDS, to_ddl
from sunledger.session import using_settings
from sunledger.sources.filesystem import Location
from sunledger.sources.sequence_files import (
    read_numbered_sequence_files,
    write_sequence_blocks,
)
from sunledger.sources.tables import FILES_PER_ROW_GROUP, empty_table
from sunledger.workspace import checkpoint_to_shared_folder

MAX_CHUNK_MB = 1024

_MARKER = "_chunks.json"

# Keep Arrow batches small: each row is a whole file or archive, and each Python worker buffers several batches.
_SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * 2**20)}


def _write_row_groups(groups: Iterable[pa.Table], sink: pa.NativeFile) -> None:
    groups = iter(groups)
    first_group = next(groups)
    options = {
        "compression": "zstd",
        "use_dictionary": False,
        "write_statistics": ["year"],
        "store_schema": False,
    }
    with pq.ParquetWriter(sink, first_group.schema, **options) as writer:
        for group in itertools.chain([first_group], groups):
            writer.write_table(group)


# Maps each format to its chunk file name template and writer. Writers compress each record group independently.
WRITERS = {
    "parquet": ("chunk-{}/records.parquet", _write_row_groups),
    "sequence": ("chunk-{}", write_sequence_blocks),
}


def chunk_limit_bytes(chunk_mb: float) -> int | None:
    """Convert a chunk size in MB, capped at ``MAX_CHUNK_MB``, to bytes. Return None (no limit) for 0 or less."""
    return max(1, int(min(chunk_mb, MAX_CHUNK_MB) * 2**20)) if chunk_mb > 0 else None


def _runs(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[object, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by ``column``, yielding each value and its batches with that column dropped."""

    def iter_slices() -> Iterator[tuple[object, pa.RecordBatch]]:
        for batch in batches:
            run_ends = pc.run_end_encode(batch[column]).run_ends.to_pylist()
            for start, end in itertools.pairwise([0, *run_ends]):
                yield batch[column][start].as_py(), batch[start:end].drop_columns(
                    column
                )

    return (
        (value, map(itemgetter(1), run))
        for value, run in itertools.groupby(iter_slices(), itemgetter(0))
    )


def _iter_row_groups(unit: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield a unit's records in fixed-size row groups, regardless of input batch boundaries."""
    records = (batch[row : row + 1] for batch in unit for row in range(len(batch)))
    while group := list(itertools.islice(records, FILES_PER_ROW_GROUP)):
        yield pa.Table.from_batches(group).combine_chunks()


def _get_stored_columns(df: DataFrame) -> list[str]:
    return [name for name in RECORD_FIELDS if name in df.columns]


def measure_written_sizes(df: DataFrame, store_format: str) -> DataFrame:
    """Measure the ``n_bytes`` that each ``unit`` adds to a chunk. A unit's records must be contiguous."""
    _, write = WRITERS[store_format]

    def get_serialized_size(groups: Iterable[pa.Table]) -> int:
        write(groups, sink := pa.MockOutputStream())
        return sink.size()

    def measure_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if first_batch := next(batches, None):
            sample = pa.table(first_batch[:1].drop_columns("unit"))
            file_overhead = 2 * get_serialized_size([sample]) - get_serialized_size(
                [sample, sample]
            )
            units = _runs(itertools.chain([first_batch], batches), "unit")
            sizes = {
                unit: get_serialized_size(_iter_row_groups(rows)) - file_overhead
                for unit, rows in units
            }
            yield pa.record_batch(
                {"unit": list(sizes), "n_bytes": list(sizes.values())}
            )

    sizes_df = df.select("unit", *_get_stored_columns(df)).mapInArrow(
        measure_partition, "unit string, n_bytes bigint"
    )
    with using_settings(df.sparkSession, _SMALL_BATCHES):
        return checkpoint_to_shared_folder(sizes_df)


def write_chunks(df: DataFrame, path: str, store_format: str) -> int:
    """Write the chunk files and return their count. Records must be contiguous by ``chunk`` and by ``unit``."""
    (name_template, write), uri = (
        WRITERS[store_format],
        Location(df.sparkSession, path).uri(),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for chunk, rows in _runs(batches, "chunk"):
            target_path = f"{root}/{name_template.format(chunk)}"
            temp_path = f"{root}/.partial-{uuid.uuid4().hex}"
            filesystem.create_dir(posixpath.dirname(target_path))
            with filesystem.open_output_stream(temp_path, compression=None) as sink:
                write(
                    (
                        group
                        for _, unit in _runs(rows, "unit")
                        for group in _iter_row_groups(unit)
                    ),
                    sink,
                )
            filesystem.move(temp_path, target_path)
            yield pa.record_batch({"chunk": [chunk]})

    with using_settings(df.sparkSession, _SMALL_BATCHES):
        return (
            df.select("chunk", "unit", *_get_stored_columns(df))
            .mapInArrow(write_partition, "chunk bigint")
            .count()
        )


def finish_chunks(
    spark: SparkSession, path: str, store_format: str, n_chunks: int
) -> None:
    """Commit the written chunks by publishing the marker file."""
    Location(spark, f"{path}/{_MARKER}").publish(
        json.dumps({"format": store_format, "n_chunks": n_chunks})
    )


def is_finished(spark: SparkSession, path: str) -> bool:
    return Location(spark, f"{path}/{_MARKER}").exists()


def is_chunked(spark: SparkSession, path: str) -> bool:
    """Return whether a job has started writing chunks to ``path``."""
    return Location(spark, f"{path}/_started").exists()


def init_chunk_store(spark: SparkSession, path: str) -> None:
    """Initialize a chunk store at a new path, or reuse one left uncommitted by an interrupted job."""
    Location(spark, f"{path}/{_MARKER}").require_absent()
    if not is_chunked(spark, path):
        Location(spark, path).require_absent()
        Location(spark, f"{path}/_started").create_marker()


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read a committed store's records with their ``chunk`` number and, for Parquet, its size as ``chunk_bytes``."""
    if not is_finished(spark, path):
        if is_chunked(spark, path):
            raise DataError(f"the chunks in {path} are unfinished; run their job again")
        marker = {"n_chunks": 0}
    else:
        marker = json.loads(Location(spark, f"{path}/{_MARKER}").read())
    if not marker["n_chunks"]:
        return empty_table(
            spark,
            StructType.fromDDL(
                f"{to_ddl(RECORD_FIELDS)}, chunk int, chunk_bytes bigint"
            ),
        )
    chunk_paths = [
        f"{path}/{WRITERS[marker['format']][0].format(chunk)}"
        for chunk in range(marker["n_chunks"])
    ]
    if marker["format"] == "sequence":
        return read_numbered_sequence_files(spark, chunk_paths).withColumnRenamed(
            "file_no", "chunk"
        )
    chunk = regexp_extract("_metadata.file_path", r"/chunk-(\d+)/[^/]+$", 1).cast("int")
    records_df = spark.read.schema(to_ddl(RECORD_FIELDS)).parquet(*chunk_paths)
    return records_df.withColumns(
        {"chunk": chunk, "chunk_bytes": col("_metadata.file_size")}
    )
