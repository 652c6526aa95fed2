"""Streaming jobs for landed archives and stored observation files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr
from pyspark.sql.streaming import DataStreamWriter

from sunledger.functions.dates import utc_date
from sunledger.functions.records import record_id
from sunledger.operators.lines import validate_lines, extract_seasonal_readings
from sunledger.operators.lookup import skew_safe_join
from sunledger.operators.ordering import top_n_per_group
from sunledger.operators.stations import eligible_files, eligible_stations
from sunledger.operators.totals import ranking_order, error_counts, sum_readings
from sunledger.plans.ingest import ingest, ingest_arrivals
from sunledger.sources.batch_table import BatchTable
from sunledger.sources.landing import scan_landing, watch_landing
from sunledger.sources.store import KeyedStore
from sunledger.streaming.runner import COMPACT_AFTER, foreach_batch_writer


def ingest_continuously(archives: DataFrame, store_path: str) -> DataStreamWriter:
    """Append archives to the keyed store as they land. The store's receipts make batch retries idempotent."""
    return foreach_batch_writer(
        archives,
        store_path,
        lambda batch: ingest_arrivals(
            batch, KeyedStore(batch.sparkSession, store_path)
        ),
    )


def ingest_landing_folder(
    spark: SparkSession, folder: str, store_path: str, files_per_batch: int
) -> DataStreamWriter:
    """Ingest a landing folder continuously.

    Spark reports no empty file and no name that starts with a dot or an underscore. Such archives are looked for
    now and with every batch.
    """
    store = KeyedStore(spark, store_path)

    def ingest_skipped_files() -> None:
        ingest(scan_landing(spark, folder, ordinary=False), store)

    def ingest_batch(batch: DataFrame) -> None:
        ingest_arrivals(batch, KeyedStore(batch.sparkSession, store_path))
        ingest_skipped_files()

    ingest_skipped_files()
    return foreach_batch_writer(
        watch_landing(spark, folder, files_per_batch), store_path, ingest_batch
    )


def winners_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the table of each year's top station by winter total so far."""
    return BatchTable(
        spark,
        path,
        "year int, station bigint, name string, total double, n_readings bigint",
    )


def get_yearly_leaders(totals: DataFrame) -> DataFrame:
    """Return each year's top-ranked row across old and new versions of the station totals.

    An infinite total is unchanged by new readings, so ties go to the version with more readings.
    """
    return top_n_per_group(
        totals, ["year"], [*ranking_order(), desc("n_readings")]
    ).drop("rank")


def track_winners(files: DataFrame, stations: DataFrame, path: str) -> DataStreamWriter:
    """Incrementally update the winners table. The state store holds one total per eligible station and year."""
    eligible_df = eligible_stations(stations)
    totals = sum_readings(
        extract_seasonal_readings(eligible_files(files, eligible_df)), "year", "station"
    )

    def update_winners(updated_totals: DataFrame) -> None:
        # Totals never decrease, so a year's winner is the previous winner or a station whose total just changed.
        table = winners_table(updated_totals.sparkSession, path)
        leaders = get_yearly_leaders(
            updated_totals.unionByName(table.read().drop("name"))
        )
        table.replace(
            leaders.join(eligible_df.select("station", "name"), "station", "left")
        )

    return foreach_batch_writer(totals, path, update_winners)


def counters_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the table that counts files, ignored files, and date and number parse errors per UTC arrival date."""
    counts_ddl = "n_files bigint, station_ignored bigint, date_parse_error bigint, data_parse_error bigint"
    return BatchTable(
        spark,
        path,
        f"stored_date date, {counts_ddl}",
        key=("stored_date",),
        compact_after=COMPACT_AFTER,
    )


def track_quality(files: DataFrame, stations: DataFrame, path: str) -> DataStreamWriter:
    """Incrementally update the data quality counters. The state store holds one row per arrival date."""
    eligible_df = eligible_stations(stations).selectExpr("station", "true AS eligible")
    flagged_files = skew_safe_join(
        files, eligible_df, "station", "left", spread_by=record_id(files)
    ).select(utc_date("stored_at").alias("stored_date"), "eligible", "content")
    # The branch that counts files does not read their content, so each file is parsed only once.
    arrivals = flagged_files.selectExpr("stored_date", "eligible IS NULL AS ignored")
    parse_errors = validate_lines(flagged_files.filter("eligible")).select(
        "stored_date", "fault"
    )
    counters = (
        arrivals.unionByName(parse_errors, allowMissingColumns=True)
        .groupBy("stored_date")
        .agg(
            expr("count(ignored) AS n_files"),
            expr("count_if(ignored) AS station_ignored"),
            *error_counts(),
        )
    )
    return foreach_batch_writer(
        counters, path, counters_table(files.sparkSession, path).upsert
    )
