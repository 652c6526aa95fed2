"""The landing folder, where downloads arrive, as rows shaped like the ``landed_files`` table.

Spark's own reader takes the ordinary archives. It yields nothing for an empty file or for a name that starts with
a dot or an underscore, so an executor lists the folder into a table, and all other files come from that listing.
Their bytes are read through ``pyarrow.fs``, and only if a job asks for them.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    regexp_replace,
    replace,
    substr,
    url_decode,
)

from sunledger.schemas import LANDED_FILES
from sunledger.sources.filesystem import Location
from sunledger.workspace import stored

_BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"

_REGULAR_ARCHIVE_GLOB = "[!._]*.tar.gz"
_IS_REGULAR_ARCHIVE = (
    r"size_bytes > 0 AND file_name RLIKE '\\A[^._/][^/]*[.]tar[.]gz\\z'"
)

# Target input size per task when reading files from the listing.
_BYTES_PER_TASK = 32 * 2**20


def _relative_path(spark: SparkSession, folder: str, uri_column: str) -> Column:
    """Convert a file URI column to a URL-decoded path relative to ``folder``."""
    path = regexp_replace(uri_column, r"^[^:/]+:(//[^/]*)?", "")
    decoded = url_decode(replace(path, lit("+"), lit("%2B")))
    return substr(
        decoded, lit(len(Location(spark, folder).absolute_path().rstrip("/")) + 2)
    )


def _to_landed_files(files_df: DataFrame, folder: str) -> DataFrame:
    # Derive the name from _metadata so that filters on it prune files before they are opened.
    landed_df = files_df.select(
        _relative_path(files_df.sparkSession, folder, "_metadata.file_path").alias(
            "file_name"
        ),
        col("length").alias("size_bytes"),
        col("modificationTime").alias("modified_at"),
        "content",
    )
    return landed_df.filter(~col("file_name").contains("/"))


def _list_files(spark: SparkSession, uri: str, subfolders: bool) -> DataFrame:
    def list_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        files = [
            info
            for info in filesystem.get_file_info(
                fs.FileSelector(root, recursive=subfolders)
            )
            if info.is_file
        ]
        columns = {
            "file_name": pa.array(
                [info.path[len(root) :].lstrip("/") for info in files], pa.string()
            ),
            "size_bytes": pa.array([info.size for info in files], pa.int64()),
            "modified_at": pa.array(
                [info.mtime_ns // 1000 for info in files], pa.timestamp("us", "UTC")
            ),
        }
        yield from pa.table(columns).to_batches(10_000)

    schema = "file_name string, size_bytes bigint, modified_at timestamp"
    return stored(spark.range(1, numPartitions=1).mapInArrow(list_files, schema))


def _with_content(listing_df: DataFrame, uri: str) -> DataFrame:
    def read_contents(file_names: pa.Array) -> pa.Array:
        filesystem, root = fs.FileSystem.from_uri(uri)
        contents = []
        for name in file_names.to_pylist():
            with filesystem.open_input_stream(
                f"{root}/{name}", compression=None
            ) as stream:
                contents.append(stream.read())
        return pa.array(contents, pa.binary())

    n_partitions = (
        listing_df.selectExpr("coalesce(sum(size_bytes), 0)").first()[0]
        // _BYTES_PER_TASK
        + 1
    )
    return listing_df.repartition(n_partitions).withColumn(
        "content", arrow_udf(read_contents, "binary")("file_name")
    )


def scan_landing(
    spark: SparkSession, folder: str, subfolders: bool = False, ordinary: bool = True
) -> DataFrame:
    """Read a folder's files, recursively if ``subfolders`` is set. ``ordinary=False`` excludes regular archives."""
    uri = Location(spark, folder).uri()
    listing_df = _list_files(spark, uri, subfolders)
    other_files_df = _with_content(
        listing_df.filter(f"NOT ({_IS_REGULAR_ARCHIVE})"), uri
    )
    if not ordinary or listing_df.filter(_IS_REGULAR_ARCHIVE).isEmpty():
        return other_files_df
    archives_df = spark.read.format("binaryFile").load(
        f"{folder}/{_REGULAR_ARCHIVE_GLOB}", recursiveFileLookup=True
    )
    return _to_landed_files(archives_df, folder).unionByName(other_files_df)


def read_landed_files(
    spark: SparkSession, path: str, subfolders: bool = False
) -> DataFrame:
    """Read landed files from a folder, or from a table if the path ends in ``.parquet``."""
    Location(spark, path).require_present()
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(LANDED_FILES).parquet(path)
    return scan_landing(spark, path, subfolders)


def watch_landing(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """The ordinary archives of a landing folder, as a stream."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE)
    files_df = reader.load(
        f"{folder}/{_REGULAR_ARCHIVE_GLOB}",
        maxFilesPerTrigger=files_per_batch,
        recursiveFileLookup=True,
    )
    return _to_landed_files(files_df, folder)
