"""Extract observation files, keyed by station and year, from landed ``.tar.gz`` archives."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    regexp_extract,
    substring_index,
    timestamp_micros,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from sunledger.operators.lookup import BROADCAST_LIMIT_BYTES
from sunledger.sources.tarballs import Entry, read_archive

# Matches an entry's base name: STATION_YEAR.csv.
ENTRY_NAME_PATTERN = r"\A([+-]?\d+)_([+-]?\d+)\.csv\z"

# Unpacked entries are returned to Spark in batches of about this size.
OUTPUT_BATCH_BYTES = 2 * 2**20

_UNPACKED = pa.schema(
    {
        "status": pa.string(),
        "entry_no": pa.int32(),
        "entry_name": pa.string(),
        "is_dir": pa.bool_(),
        "n_bytes": pa.int64(),
        "content": pa.binary(),
    }
)
_NO_ENTRY = Entry(None, None, None, None, None)


def is_archive() -> Column:
    """Whether ``file_name`` is a ``.tar.gz`` directly in the landing folder."""
    return expr("endswith(file_name, '.tar.gz') AND NOT contains(file_name, '/')")


def select_archives(landed: DataFrame) -> DataFrame:
    """Filter landed files to archives, returning ``archive``, ``landed_at`` and ``content``."""
    archives_df = landed.where(is_archive())
    return archives_df.selectExpr(
        "file_name AS archive", "modified_at AS landed_at", "content"
    )


def filter_unprocessed(archives_df: DataFrame, processed_df: DataFrame) -> DataFrame:
    """Exclude archives that are marked final or were already processed with the same ``landed_at``."""
    seen_df = processed_df.selectExpr(
        "archive AS seen", "landed_at AS seen_at", "is_final"
    )
    return archives_df.join(
        seen_df,
        expr("archive = seen AND (is_final OR landed_at <=> seen_at)"),
        "left_anti",
    )


def find_pending_archives(
    landed: DataFrame, processed_df: DataFrame
) -> DataFrame | None:
    """Return the archives that still need processing, or None if there are none.

    ``processed_df`` has ``archive``, ``landed_at`` and ``is_final``. A non-final archive becomes pending again
    when it is redelivered. Selection uses only names and timestamps, and the oldest pending timestamp is
    pushed down to the scan, so the content of older archives is never read.
    """
    pending_df = filter_unprocessed(
        select_archives(landed).drop("content"), processed_df
    )
    name_bytes, oldest = pending_df.selectExpr(
        "sum(octet_length(archive) + 16)", "min(unix_micros(landed_at))"
    ).first()
    if name_bytes is None:
        return None
    recent_df = landed.where(col("modified_at") >= timestamp_micros(lit(oldest)))
    pending_df = pending_df.select("archive")
    return select_archives(recent_df).join(
        broadcast(pending_df) if name_bytes <= BROADCAST_LIMIT_BYTES else pending_df,
        "archive",
        "left_semi",
    )


def _unpack_batch(
    batch: pa.RecordBatch, with_content: bool
) -> Iterator[pa.RecordBatch]:
    passthrough = batch.drop_columns("content")

    def build_batch(rows: list[tuple]) -> pa.RecordBatch:
        source_indices, *columns = zip(*rows)
        arrays = [
            pa.array(values, field.type) for values, field in zip(columns, _UNPACKED)
        ]
        names = passthrough.schema.names + _UNPACKED.names
        return pa.RecordBatch.from_arrays(
            passthrough.take(list(source_indices)).columns + arrays, names
        )

    rows, buffered_bytes = [], 0
    for source_index, archive in enumerate(batch["content"]):
        status, entries = read_archive(archive.as_py(), with_content)
        rows.append((source_index, status, *_NO_ENTRY))
        for entry in entries:
            rows.append((source_index, status, *entry))
            buffered_bytes += entry.weight()
            if buffered_bytes >= OUTPUT_BATCH_BYTES:
                yield build_batch(rows)
                rows, buffered_bytes = [], 0
    if rows:
        yield build_batch(rows)


def unpack_archives(archives_df: DataFrame, with_content: bool = True) -> DataFrame:
    """Unpack the ``content`` of each archive where it lies, keeping its other columns on every row.

    Every archive gives one row without ``entry_no`` that tells its ``status``: intact, empty or corrupt.
    Only an intact one also gives a row per entry, in which a CSV file has its bytes as ``content``.
    """

    def unpack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _unpack_batch(batch, with_content)

    schema = StructType(
        [*archives_df.drop("content").schema, *from_arrow_schema(_UNPACKED)]
    )
    return archives_df.mapInArrow(unpack_partition, schema)


def classify_entries(entries_df: DataFrame) -> DataFrame:
    """Add each entry's ``verdict`` and, for ``kept`` entries, the ``station`` and ``year`` parsed from the name."""
    base_name = substring_index("entry_name", "/", -1)
    rejection_reason = expr("""CASE WHEN is_dir THEN 'directory'
                WHEN NOT endswith(entry_name, '.csv') THEN 'not_csv'
                WHEN n_bytes = 0 THEN 'empty' END""")
    station = regexp_extract(base_name, ENTRY_NAME_PATTERN, 1).try_cast("bigint")
    year = regexp_extract(base_name, ENTRY_NAME_PATTERN, 2).try_cast("int")
    has_valid_name = (
        base_name.rlike(ENTRY_NAME_PATTERN) & station.isNotNull() & year.isNotNull()
    )
    verdict = coalesce(
        rejection_reason,
        when(has_valid_name, "kept").when(base_name.isNotNull(), "bad_name"),
    )
    is_accepted = expr("verdict = 'kept'")
    return entries_df.withColumn("verdict", verdict).withColumns(
        {"station": when(is_accepted, station), "year": when(is_accepted, year)}
    )


def filter_csv_entries(classified_df: DataFrame) -> DataFrame:
    """Filter classified entries to non-empty CSV files, including those with invalid names."""
    return classified_df.where("verdict IN ('kept', 'bad_name')")


def unpack_station_years(
    archives_df: DataFrame, with_content: bool = True
) -> DataFrame:
    """Return the station-year entries of intact archives, plus the status row of every archive."""
    return classify_entries(unpack_archives(archives_df, with_content)).where(
        "entry_no IS NULL OR verdict = 'kept'"
    )


def audit_entries(archives_df: DataFrame) -> DataFrame:
    """List every entry of every intact archive with the reason ingestion accepts or rejects it."""
    entries_df = classify_entries(
        unpack_archives(archives_df, with_content=False)
    ).where("entry_no IS NOT NULL")
    return entries_df.select(
        "archive", "entry_no", "entry_name", "n_bytes", "verdict", "station", "year"
    )


def check_integrity(landed: DataFrame) -> DataFrame:
    """Report each landed file's ``status`` and, for intact archives, the entry count and unpacked size."""
    # Pass non-archive files through with null content so the landing folder is scanned only once.
    files_df = landed.select(
        "file_name", when(is_archive(), col("content")).alias("content")
    )
    sizes_df = (
        unpack_archives(files_df, with_content=False)
        .groupBy("file_name", "status")
        .agg(count("entry_no").alias("n_entries"), F.sum("n_bytes").alias("n_bytes"))
    )
    return sizes_df.select(
        "file_name",
        when(is_archive(), col("status")).otherwise("not_archive").alias("status"),
        expr("IF(status = 'intact', n_entries, NULL) AS n_entries"),
        expr("IF(status = 'intact', coalesce(n_bytes, 0), NULL) AS unpacked_bytes"),
    )
