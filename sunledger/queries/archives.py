"""Queries that validate landed archives or ingest them into the keyed store."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, sha2

from sunledger.operators import archives, supply
from sunledger.operators.store_audit import fingerprint, record_sizes
from sunledger.plans import chain, download, ingest
from sunledger.plans.winter_totals import WinterTotals
from sunledger.sources.chunks import read_chunks
from sunledger.sources.store import KeyedStore
from sunledger.sources.tables import read_table
from sunledger.sources.web import RecordedResponses
from sunledger.workspace import new_scratch_path

FIRST_RUN_AT = datetime.datetime(2021, 4, 16, tzinfo=datetime.UTC)
CHUNK_MB = 0.125


def _read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_files")


def _read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return archives.select_archives(_read_landed_files(spark, data_dir))


def _create_scratch_store(spark: SparkSession) -> KeyedStore:
    return KeyedStore(spark, new_scratch_path(spark, "store"))


def ingest_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill a new keyed store from the landing folder, and list its records with size and checksum.

    Many small archives become a few large files that later jobs can scan in parallel. Every STATION_YEAR.csv of an
    intact archive is kept byte for byte, repeats too. Empty and corrupt archives leave only a receipt.
    """
    store = _create_scratch_store(spark)
    ingest.ingest(_read_landed_files(spark, data_dir), store)
    return store.records().select(
        "archive", "entry_no", "station", "year", *fingerprint()
    )


def ingest_archives_chunked(
    spark: SparkSession, data_dir: str, chunk_mb: float = CHUNK_MB
) -> DataFrame:
    """Ingest archives into directories chunk-0, chunk-1, etc. for easy transfer and return each archive's chunk.

    Archives are assigned in name order and never split. A chunk ends with the archive that brings its compressed
    size to the limit. chunk_bytes is the compressed size as written.
    """
    path = new_scratch_path(spark, "chunks")
    ingest.ingest_chunked(_read_landed_files(spark, data_dir), path, chunk_mb)
    grouped_records = read_chunks(spark, path).groupBy("archive", "chunk")
    return grouped_records.agg(*record_sizes(), expr("max(chunk_bytes) AS chunk_bytes"))


def index_to_store(
    spark: SparkSession, data_dir: str, chunk_mb: float = CHUNK_MB
) -> DataFrame:
    """Run the pipeline from index pages to SequenceFile chunks, using recorded HTTP responses.

    Downloads the pending links, then ingests all intact archives, both existing and new. Returns one row per record
    read back from the store, with its chunk, size and checksum.
    """
    base_dir = new_scratch_path(spark, "index-to-store")
    pages_df = read_table(spark, data_dir, "index_pages")
    download.index_to_store(
        spark,
        pages_df,
        f"{base_dir}/landing",
        f"{base_dir}/store",
        transport=RecordedResponses(read_table(spark, data_dir, "publisher_responses")),
        chunk_mb=chunk_mb,
        landed_before=_read_landed_files(spark, data_dir),
    )
    return read_chunks(spark, f"{base_dir}/store").select(
        "chunk", "station", "year", *fingerprint()
    )


def ingest_resume(
    spark: SparkSession, data_dir: str, first_run_at: datetime.datetime = FIRST_RUN_AT
) -> DataFrame:
    """Simulate recovery from an interrupted ingest and summarize the stored records for each archive.

    The first run ingests archives landed before first_run_at. The second run stops after staging its records,
    without committing them, and is then restarted.
    """
    landed_df = _read_landed_files(spark, data_dir)
    store = _create_scratch_store(spark)
    ingest.ingest(landed_df.filter(col("modified_at") < first_run_at), store, run=1)
    ingest.stage_ingest(landed_df, store, run=2)
    ingest.ingest(landed_df, store, run=2)

    archive_sizes_df = store.records().groupBy("archive").agg(*record_sizes())
    receipts_df = store.receipts().selectExpr("archive", "run", "outcome AS status")
    return receipts_df.join(archive_sizes_df, "archive", "left").fillna(0)


def store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed archives into a copy of the store and return the resulting records.

    A plain ingest would append a redelivered station-year and double count its totals. The upsert replaces all
    records for a key with the most recently landed entry and leaves other keys unchanged.
    """
    store = _create_scratch_store(spark)
    store.add_files(read_table(spark, data_dir, "station_files"))
    ingest.upsert_archives(_read_landed_files(spark, data_dir), store)
    return store.records().select(
        "station", "year", "file_id", "archive", *fingerprint()
    )


def archives_to_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full run from the landing folder: ingest, flat export and ranking, as one job that can be restarted.

    One row per year with its number of exported lines and its best winter station, which is null if no eligible
    station has a line that counts.
    """
    metadata_df = read_table(spark, data_dir, "metadata_lines")
    return chain.run_winners_pipeline(
        _read_landed_files(spark, data_dir),
        metadata_df,
        new_scratch_path(spark, "chain"),
    )


def winter_totals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store's winter totals, then update them incrementally by reading only the landed archives.

    Returns one row per year and eligible station, marked inserted, updated or unchanged by the merge. The job tracks
    processed archives and also refreshes the winners table.
    """
    stations_df = read_table(spark, data_dir, "stations")
    totals = WinterTotals(spark, new_scratch_path(spark, "winter-totals"))
    totals.build(read_table(spark, data_dir, "station_files"), stations_df)
    return totals.merge(_read_landed_files(spark, data_dir), stations_df)


def archive_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A health check of the landing folder, to be run between a download and an ingest.

    One row per file: not_archive, empty, corrupt or intact, the last with its number of entries and unpacked size.
    The empty and corrupt archives are also written as a list to fetch again.
    """
    return ingest.check_landing(
        _read_landed_files(spark, data_dir), new_scratch_path(spark, "refetch")
    )


def archive_entry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every entry in the intact archives to help diagnose files missing from the store.

    The verdict is directory, not_csv, empty, bad_name or kept. Kept entries include their station and year.
    """
    return archives.audit_entries(_read_archives(spark, data_dir))


def archive_resend_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a merge by classifying each station-year in the landed archives as new, identical or revised."""
    return supply.preview_merge(
        _read_archives(spark, data_dir), read_table(spark, data_dir, "station_files")
    )


def unpack_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archive's status and the entries of intact archives, with a checksum for each CSV file."""
    unpacked_df = archives.unpack_archives(_read_archives(spark, data_dir))
    return unpacked_df.withColumn("sha256", sha2("content", 256)).drop("content")


def _keyed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return archives.classify_entries(
        archives.unpack_archives(_read_archives(spark, data_dir), with_content=False)
    )


def filter_csv_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty CSV files in the intact archives."""
    entries_df = archives.filter_csv_entries(_keyed_entries(spark, data_dir))
    return entries_df.select("archive", "entry_no", "entry_name", "n_bytes")


def key_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid entries with the station and year parsed from their names."""
    entries_df = _keyed_entries(spark, data_dir).filter("verdict = 'kept'")
    return entries_df.select("archive", "entry_no", "entry_name", "station", "year")
