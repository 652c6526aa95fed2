"""The keyed store: whole observation files, keyed by station and year and stored as compressed Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from sunledger.schemas import RECORD_FIELDS, to_ddl
from sunledger.sources import chunks
from sunledger.sources.batch_table import BatchTable
from sunledger.sources.filesystem import Location
from sunledger.sources.sequence_files import read_sequence_files
from sunledger.sources.tables import estimate_row_group_options

STORE_FORMATS = tuple(chunks.WRITERS)

_TABLE_SCHEMA = f"{to_ddl(RECORD_FIELDS)}, status string, run int, kind string"


def _to_records(files_df: DataFrame) -> DataFrame:
    return files_df.selectExpr(
        *(name for name in RECORD_FIELDS if name in files_df.columns),
        "'record' AS kind",
    )


class KeyedStore:
    """Stores file records and an ingestion status row (receipt) for each processed archive.

    Both share one table, in the partitions ``kind=record``, ``kind=ingested`` and ``kind=quarantined``.
    All three are written in one pass over the archives and committed atomically, so they stay consistent. Records
    are further partitioned by year, so each year can be read or rewritten independently.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = BatchTable(
            spark,
            path,
            _TABLE_SCHEMA,
            key=("station", "year"),
            partition_by=("kind", "year"),
        )

    def records(self) -> DataFrame:
        """Return the stored file records."""
        return self.table.read(
            self.table.folders(lambda kind, _: kind == "record")
        ).selectExpr(*RECORD_FIELDS)

    def receipts(self) -> DataFrame:
        """Return one row per processed archive with its ``run``, ``status`` and ``outcome``."""
        receipts_df = self.table.read(
            self.table.folders(lambda kind, _: kind != "record")
        )
        return receipts_df.selectExpr(
            "archive", "landed_at", "run", "status", "kind AS outcome"
        )

    def add_files(self, files_df: DataFrame) -> None:
        """Append observation files that are already keyed and numbered."""
        self.table.append(_to_records(files_df), **estimate_row_group_options(files_df))

    def replace_files(self, files_df: DataFrame) -> None:
        """Upsert keyed and numbered files, replacing all existing records with the same station and year."""
        self.table.upsert(_to_records(files_df))

    def stage(self, unpacked_df: DataFrame, run: int | None = None) -> int:
        """Stage keyed entries and their archives' status rows without committing. ``run`` defaults to the next run."""
        run = self.table.version() + 1 if run is None else run
        kind = expr("""CASE WHEN entry_no IS NOT NULL THEN 'record'
                    WHEN status = 'intact' THEN 'ingested'
                    ELSE 'quarantined' END""")
        batch_df = unpacked_df.select(
            "station", "year", "content", "archive", "entry_no", "landed_at", "status"
        )
        return self.table.stage(batch_df.withColumns({"run": lit(run), "kind": kind}))


def read_station_years(
    spark: SparkSession, path: str, store_format: str = "parquet"
) -> DataFrame:
    """Read records from a keyed store, a chunk store, a plain Parquet table or SequenceFiles."""
    if store_format not in STORE_FORMATS:
        raise ValueError(
            f"the format must be one of {STORE_FORMATS}, got {store_format!r}"
        )
    Location(spark, path).require_present()
    if chunks.is_chunked(spark, path):
        return chunks.read_chunks(spark, path).drop("chunk", "chunk_bytes")
    if store_format == "sequence":
        return read_sequence_files(spark, path)
    store = KeyedStore(spark, path)
    return (
        store.records()
        if store.table.exists()
        else spark.read.schema(to_ddl(RECORD_FIELDS)).parquet(path)
    )
