"""Unique identifiers for stored records, based on either a ``file_id`` or archive lineage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

# Sorting by these columns in this order ranks records from oldest to newest. A later ``landed_at`` is newer,
# and records without one are older than all landed records.
_LINEAGE_COLUMNS = ("landed_at", "archive", "entry_no", "file_id")


def get_lineage_columns(df: DataFrame) -> list[str]:
    """Return the lineage columns present in ``df``, which together identify a record."""
    return [name for name in _LINEAGE_COLUMNS if name in df.columns]


def record_id(df: DataFrame) -> Column:
    """Return a non-null struct that uniquely identifies a record and compares greater for newer records."""
    return struct(*get_lineage_columns(df))
