"""Parquet tables with fixed schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from sunledger.schemas import INPUT_TABLES
from sunledger.session import using_settings, get_unset_settings

# Keeping one file open per year or outcome lets partitioned writes skip the sort.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

# Settings for rows that contain whole files. Readers hold a row group in memory uncompressed, so cap groups by
# row count: a compressed size limit would allow thousands of rows. Without a better estimate, assume 1 MB per file.
ROW_GROUP_BYTES = 32 * 2**20
FILES_PER_ROW_GROUP = 32
_FILE_SAMPLE_SIZE = 256
_ROW_LIMIT_OPTION = "parquet.block.row.count.limit"
_WHOLE_FILE_OPTIONS = {
    "compression": "zstd",
    _ROW_LIMIT_OPTION: str(FILES_PER_ROW_GROUP),
    "parquet.block.size": str(ROW_GROUP_BYTES // 4),
    "parquet.page.size.row.check.min": "8",
    "parquet.enable.dictionary#content": "false",
    "parquet.column.statistics.enabled#content": "false",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``data_dir``."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def estimate_row_group_options(files_df: DataFrame) -> dict[str, str]:
    """Return writer options targeting ``ROW_GROUP_BYTES`` per uncompressed row group, based on the first files."""
    avg_file_bytes = (
        files_df.limit(_FILE_SAMPLE_SIZE)
        .selectExpr("avg(octet_length(content))")
        .first()[0]
    )
    return {
        _ROW_LIMIT_OPTION: str(
            int(ROW_GROUP_BYTES / max(avg_file_bytes or 0, 1024)) + 1
        )
    }


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str
) -> None:
    """Write a new folder of Parquet files, failing if the path already exists."""
    spark = rows.sparkSession
    default_options = _WHOLE_FILE_OPTIONS if "content" in rows.columns else {}
    with using_settings(spark, get_unset_settings(spark, _CONCURRENT_WRITER_SETTINGS)):
        rows.write.options(**default_options | options).partitionBy(
            *partition_by
        ).parquet(path, mode="errorifexists")


def write_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new table and return a DataFrame that reads it back, failing if the path already exists."""
    write_parquet(rows, path, partition_by)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_sorted_list(rows: DataFrame, path: str, sort_by: str) -> None:
    """Write a work list as JSON Lines. Reading the files in name order yields rows sorted by ``sort_by``."""
    rows.orderBy(sort_by).write.json(path, mode="errorifexists")
