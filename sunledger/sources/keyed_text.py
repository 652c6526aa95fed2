"""Text files keyed by year: ``year<TAB>value`` lines with no header or quoting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    concat_ws,
    instr,
    pmod,
    regexp_extract,
    substr,
    substring_index,
)


def partition_by_year(rows: DataFrame, n_partitions: int = 2) -> DataFrame:
    """Repartition by ``year`` modulo ``n_partitions`` and sort each partition by year."""
    if n_partitions < 1:
        raise ValueError(f"there must be at least one output file, got {n_partitions}")
    return rows.repartitionById(
        n_partitions, pmod("year", n_partitions)
    ).sortWithinPartitions("year")


def write_keyed_text(rows: DataFrame, path: str) -> None:
    """Write ``year`` and ``value``, one file per partition, failing if the folder exists."""
    rows.select(concat_ws("\t", "year", "value")).write.mode("errorifexists").text(path)


def read_keyed_text(spark: SparkSession, path: str) -> DataFrame:
    """Read ``year``, ``value`` and the part file number as ``output_file``. Values may contain tabs."""
    return spark.read.text(path).select(
        substring_index("value", "\t", 1).cast("int").alias("year"),
        substr("value", instr("value", "\t") + 1).alias("value"),
        regexp_extract("_metadata.file_name", r"^part-(\d+)", 1)
        .try_cast("int")
        .alias("output_file"),
    )
