"""Helpers for joining results computed on a narrow projection back to the original document rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64


def row_key() -> Column:
    """Return a struct join key of ``doc_id`` and ``text_hash`` that matches only rows with the same ID and text.

    Unlike the ID alone, it is null-safe and distinguishes texts that share an ID. Unlike the hash alone, it avoids
    partition skew when a text has many duplicates.
    """
    text_hash = xxhash64(coalesce("text", lit("")))
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"), text_hash.alias("text_hash")
    ).alias("key")


def wrapped(docs: DataFrame) -> DataFrame:
    """Return the join ``key`` and the original columns, nested in a ``row`` struct to avoid name collisions."""
    return docs.select(row_key(), struct("*").alias("row"))
