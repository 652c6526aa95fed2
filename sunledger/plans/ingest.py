"""Jobs that ingest landed archives into the keyed store.

Empty and corrupt archives produce no records. They are quarantined by name and retried once they have been
downloaded again.
"""

import logging
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, desc, expr, lit, sha2

from sunledger.errors import DataError
from sunledger.operators.archives import (
    check_integrity,
    is_archive,
    find_pending_archives,
    filter_unprocessed,
    select_archives,
    unpack_station_years,
)
from sunledger.operators.chunking import repartition_by_chunk
from sunledger.operators.feed import has_valid_hour
from sunledger.operators.lines import line_source_columns
from sunledger.operators.lookup import skew_safe_join
from sunledger.operators.ordering import top_n_per_group
from sunledger.operators.packing import (
    consolidate,
    pack_station_years,
    parse_lines_with_time,
    drop_feed_hours,
)
from sunledger.sources import chunks
from sunledger.sources.batch_table import WriteMode
from sunledger.sources.filesystem import Location
from sunledger.sources.store import KeyedStore
from sunledger.sources.tables import write_sorted_list, write_table
from sunledger.workspace import checkpoint_to_shared_folder, temporary_tables

log = logging.getLogger(__name__)


def _fail_on_corrupt(statuses: DataFrame) -> None:
    n_corrupt, first_corrupt = (
        statuses.filter("status = 'corrupt'").agg(count("*"), F.min("archive")).first()
    )
    if n_corrupt:
        raise DataError(
            f"archive {first_corrupt} is corrupt ({n_corrupt} corrupt in all)"
        )


def _processed_archives(store: KeyedStore) -> DataFrame:
    return store.receipts().withColumn("is_final", expr("outcome = 'ingested'"))


def stage_ingest(
    landed: DataFrame, store: KeyedStore, run: int | None = None
) -> int | None:
    """Unpack unprocessed archives into an uncommitted batch and return its id, or None if nothing is pending."""
    if store.table.version():
        archives = find_pending_archives(landed, _processed_archives(store))
    else:
        archives = (
            None if landed.filter(is_archive()).isEmpty() else select_archives(landed)
        )
    if archives is None:
        log.info("no new archive to ingest")
        return None
    return store.stage(unpack_station_years(archives), run)


def ingest(
    landed: DataFrame, store: KeyedStore, strict: bool = False, run: int | None = None
) -> None:
    """Append the station-year entries of all new archives to the store, in one pass and without a shuffle.

    Records and receipts are committed atomically, so an interrupted job is safe to rerun. If ``strict`` is set,
    a corrupt archive fails the run and nothing is committed.
    """
    batch_id = stage_ingest(landed, store, run)
    if batch_id is None:
        return
    if strict:
        _fail_on_corrupt(
            store.table.read_staged(batch_id).filter("kind = 'quarantined'")
        )
    store.table.commit(batch_id, WriteMode.APPEND)


def ingest_arrivals(landed: DataFrame, store: KeyedStore) -> None:
    """Like ``ingest``, for files that are probably all new and are read exactly once, such as a streaming micro-batch.

    All archives are unpacked and staged first. The new ones are restaged only if others were already processed.
    """
    table = store.table
    batch_id = store.stage(unpack_station_years(select_archives(landed)))
    staged = table.read_staged(batch_id)
    receipts = staged.filter("kind != 'record'")
    new_archives = filter_unprocessed(receipts, _processed_archives(store)).select(
        "archive"
    )
    if n_new := new_archives.count():
        if n_new < receipts.count():
            batch_id = table.stage(
                skew_safe_join(
                    staged, new_archives, "archive", "left_semi", spread_by="entry_no"
                )
            )
        table.commit(batch_id, WriteMode.APPEND)


def upsert_archives(landed: DataFrame, store: KeyedStore) -> None:
    """Upsert archives so that the latest entry for a station and year replaces all stored records for that key.

    The latest entries are selected using metadata only, so unpacked files are never shuffled or sorted. A
    late-arriving older archive cannot overwrite a newer one.
    """
    archives = find_pending_archives(
        landed, store.receipts().withColumn("is_final", lit(False))
    )
    if archives is None:
        log.info("no new archive to merge")
        return

    listing = checkpoint_to_shared_folder(
        unpack_station_years(archives, with_content=False)
    )
    keys = ["station", "year"]
    version_cols = ["landed_at", "archive", "entry_no"]
    incoming = listing.filter("entry_no IS NOT NULL").selectExpr(
        *keys, *version_cols, "true AS is_new"
    )
    stored = (
        store.records()
        .filter("archive IS NOT NULL")
        .selectExpr(*keys, *version_cols, "false AS is_new")
    )
    updates = top_n_per_group(
        incoming.unionByName(stored), keys, [desc(name) for name in version_cols]
    ).filter("is_new")
    entry_sets = updates.groupBy("archive").agg(collect_set("entry_no").alias("wanted"))

    matched = skew_safe_join(
        archives,
        checkpoint_to_shared_folder(entry_sets),
        "archive",
        "inner",
        spread_by="archive",
    )
    records = unpack_station_years(matched).filter("array_contains(wanted, entry_no)")
    receipts = listing.filter("entry_no IS NULL")
    store.table.commit(
        store.stage(records.drop("wanted").unionByName(receipts)), WriteMode.UPSERT
    )


def store_feed(feed: DataFrame, store: KeyedStore) -> None:
    """Merge feed readings from any time range into the store, as one file per station and year.

    Feed readings replace the stored lines for the same hours. All other lines stay in their files.
    """
    retained_files = drop_feed_hours(store.records(), feed)
    store.replace_files(
        retained_files.unionByName(pack_station_years(feed), allowMissingColumns=True)
    )


def consolidate_store(files: DataFrame, path: str) -> DataFrame:
    """Compact files into a new store with one time-ordered file per station and year, and report line counts per key.

    Data lines missing a valid date or hour are written under ``_quarantine``. Keys with no valid lines get no file.
    """
    spark = files.sparkSession
    keys = ["station", "year"]
    Location(spark, path).require_absent()
    store = KeyedStore(spark, path)
    invalid = (
        parse_lines_with_time(files)
        .filter(~has_valid_hour())
        .select(*line_source_columns(files), "line")
    )
    quarantine_counts = (
        write_table(invalid, f"{path}/_quarantine")
        .groupBy(*keys)
        .agg(count("*").alias("n_quarantined"))
    )
    with temporary_tables(spark) as materialize:
        merged = materialize(consolidate(files))
        store.add_files(merged)
        line_counts = checkpoint_to_shared_folder(
            merged.select(*keys, "n_kept", "n_superseded")
        )
    report = files.groupBy(*keys).agg(count("*").alias("n_files"))
    for stats in (
        line_counts,
        quarantine_counts,
        store.records().select(*keys, sha2("content", 256).alias("sha256")),
    ):
        report = report.join(stats, keys, "left")
    return report.fillna(0)


def ingest_chunked(
    landed: DataFrame,
    path: str,
    chunk_mb: float,
    strict: bool = False,
    store_format: str = "parquet",
) -> None:
    """Ingest archives into a new store, in chunks of about ``chunk_mb`` MB each on disk.

    Archives are ordered by name and never split. A first pass measures their output size so they can be shuffled
    to their chunk's task while still compressed. Empty and corrupt archives are listed under ``_quarantine``.
    An interrupted job is safe to rerun.
    """
    spark = landed.sparkSession
    archives = select_archives(landed)
    if archives.isEmpty():
        log.info("no archive to ingest")
        return

    def extract_records(df: DataFrame) -> DataFrame:
        return (
            unpack_station_years(df)
            .filter("entry_no IS NOT NULL")
            .withColumn("unit", col("archive"))
        )

    sizes = chunks.measure_written_sizes(
        extract_records(archives), store_format
    ).withColumnRenamed("unit", "archive")
    archives_without_records = skew_safe_join(
        archives, sizes, "archive", "left_anti", spread_by="archive"
    )
    invalid_archives = unpack_station_years(
        archives_without_records, with_content=False
    ).filter("status != 'intact'")
    invalid_archives = checkpoint_to_shared_folder(
        invalid_archives.select("archive", "status")
    )
    if strict:
        _fail_on_corrupt(invalid_archives)

    chunks.init_chunk_store(spark, path)
    chunked = repartition_by_chunk(
        archives, sizes, "archive", chunks.chunk_limit_bytes(chunk_mb)
    )
    n_chunks = chunks.write_chunks(extract_records(chunked), path, store_format)
    write_sorted_list(
        invalid_archives, f"{path}/_quarantine/attempt-{uuid.uuid4().hex}", "archive"
    )
    chunks.finish_chunks(spark, path, store_format, n_chunks)


def check_landing(landed: DataFrame, refetch_path: str) -> DataFrame:
    """Return the integrity status of every landed file, and write the list of archives to refetch, sorted by name."""
    statuses = checkpoint_to_shared_folder(check_integrity(landed))
    invalid_archives = statuses.filter("status IN ('empty', 'corrupt')").select(
        "file_name", "status"
    )
    write_sorted_list(invalid_archives, refetch_path, "file_name")
    return statuses
