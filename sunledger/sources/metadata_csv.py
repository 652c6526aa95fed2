"""Read the station metadata CSV as numbered lines. Order matters: the last line for each ID takes precedence."""

from codecs import BOM_UTF8
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, when

from sunledger.operators.ordering import with_row_number
from sunledger.schemas import METADATA_LINES
from sunledger.sources.filesystem import Location


def _with_byte_order_marks(df: DataFrame, uris: list[str]) -> DataFrame:
    """Restore the byte order mark (BOM) that Spark's text reader strips from the start of a file."""
    bom_paths = [
        urlsplit(uri).path
        for uri in uris
        if Location(df.sparkSession, unquote(uri)).read(3) == BOM_UTF8
    ]
    if not bom_paths:
        return df
    first_lines = df.groupBy("file").agg(F.min("line_no")).collect()
    needs_bom = col("line_no").isin(
        [line_no for uri, line_no in first_lines if urlsplit(uri).path in bom_paths]
    )
    return df.withColumn(
        "line", concat(when(needs_bom, BOM_UTF8.decode()).otherwise(""), "line")
    )


def read_metadata_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_no`` and ``line`` from a CSV file, or from a table if the path ends in ``.parquet``.

    Large files are read in splits, so lines are ordered by split offset and then by position within the split.
    A byte order mark is preserved in the first line, as it is in the table.
    """
    Location(spark, path).require_present()
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(METADATA_LINES).parquet(path)
    text_df = spark.read.text(path)
    lines_df = text_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS place",
        "make_valid_utf8(value) AS line",
    )
    numbered_df = with_row_number(
        lines_df, ["file", "split_start", "place"], name="line_no"
    )
    return _with_byte_order_marks(numbered_df, text_df.inputFiles()).select(
        "line_no", "line"
    )
