"""Batch jobs that publish tables from the live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, desc, expr, lit

from sunledger.operators import climate, sketches
from sunledger.operators.dealing import repartition_by_key
from sunledger.operators.feed import (
    DAY_KEY,
    HOUR_KEY,
    complete_days,
    distinct_readings,
    has_valid_hour,
)
from sunledger.operators.feed_quality import with_violations
from sunledger.operators.hourly import MAX_GAP_HOURS, interpolate_gaps
from sunledger.operators.ordering import top_n_per_group
from sunledger.schemas import HOURLY_READINGS, MEASURE_FIELDS
from sunledger.sources.batch_table import BatchTable
from sunledger.sources.tables import write_table

DAILY_SCHEMA = (
    "station bigint, obs_date date, n_hours int, glo_wh double, dir_wh double, dif_wh double, "
    "peak_hour int, sunshine_hours int, clearness double"
)

# Across consecutive hours in a batch, the first two columns increment and the others rarely change.
_STEADY_COLUMNS = (
    "obs_hour",
    "reading_id",
    "station",
    "year",
    "obs_date",
    "received_at",
    "aod",
    "precip_water",
    *(name for name in MEASURE_FIELDS if name.endswith(("_unc", "_source", "_flag"))),
    "total_cloud_cover",
)


class CurrentReadings:
    """Table of the latest reading per station-hour. Readings without a valid date and hour are quarantined."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{HOURLY_READINGS}, obs_year int"
        self.table = BatchTable(
            spark, path, schema, key=HOUR_KEY, partition_by=("obs_year",)
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("obs_year")

    def quarantined(self) -> DataFrame:
        """Return the deduplicated quarantined readings."""
        return distinct_readings(self.table.read_journal(HOURLY_READINGS))

    def merge(self, incoming: DataFrame) -> None:
        """Upsert the readings that are newer than the stored ones, so batches may arrive out of order.

        The batch is shuffled once, together with the stored keys of the affected years. Each station-day stays
        sorted within one partition, which keeps both the shuffle and the output files small.
        """
        valid = incoming.filter(has_valid_hour()).withColumn(
            "obs_year", F.year("obs_date")
        )
        versions = valid.withColumn("is_new", lit(True))
        if self.table.version():
            affected_years = set(valid.agg(collect_set("obs_year")).first()[0])
            stored = self.table.read(
                self.table.folders(lambda year: int(year) in affected_years)
            )
            stored_keys = stored.selectExpr(*HOUR_KEY, "reading_id", "false AS is_new")
            versions = versions.unionByName(stored_keys, allowMissingColumns=True)
        latest = top_n_per_group(
            repartition_by_key(versions, *DAY_KEY),
            HOUR_KEY,
            [desc("reading_id"), "is_new"],
        )
        updates = latest.filter("is_new").select(*valid.columns)
        self.table.upsert(updates, journal=incoming.filter(~has_valid_hour()))


def daily_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the table written by ``publish_daily_insolation``."""
    return BatchTable(spark, path, DAILY_SCHEMA)


def publish_daily_insolation(feed: DataFrame, path: str) -> DataFrame:
    """Build the daily table. A rerun replaces it atomically, so readers see the old version until the commit."""
    table = daily_table(feed.sparkSession, path)
    table.replace(climate.daily_insolation(feed))
    return table.read()


def publish_typical_year(feed: DataFrame, folder: str) -> DataFrame:
    """Write each station's typical ``months`` and the ``hours`` of those months, and return the months."""
    months = write_table(
        climate.typical_months(complete_days(feed)), f"{folder}/months"
    )
    write_table(climate.typical_hours(feed, months), f"{folder}/hours")
    return months


def _reorder_columns_for_compression(feed: DataFrame) -> DataFrame:
    """Move repetitive columns to the front. Shuffle data is row-based and compresses better when they are adjacent."""
    leading_cols = [name for name in _STEADY_COLUMNS if name in feed.columns]
    return feed.select(*leading_cols, *feed.drop(*leading_cols).columns)


def screen_physical_limits(feed: DataFrame, path: str) -> DataFrame:
    """Split the readings, in one pass, into ``outcome=clean`` and ``outcome=quarantined``.

    Returns one row per quarantined reading and rule that it breaks.
    """
    outcome = expr("IF(size(violations) = 0, 'clean', 'quarantined')")
    readings = distinct_readings(
        _reorder_columns_for_compression(feed), in_runs=True
    ).select(*feed.columns)
    validated = with_violations(readings).withColumn("outcome", outcome)
    quarantined = write_table(validated, path, "outcome").filter(
        "outcome = 'quarantined'"
    )
    violations = quarantined.selectExpr("reading_id", "station", "inline(violations)")
    return violations.select("reading_id", "rule", "station", "observed", "expected")


def publish_repaired_series(
    feed: DataFrame, path: str, max_gap_hours: int = MAX_GAP_HOURS
) -> DataFrame:
    """Write the hourly series with short gaps interpolated and flagged as ``filled``, and return those rows."""
    return (
        write_table(interpolate_gaps(feed, max_gap_hours), path)
        .filter("filled")
        .drop("filled")
    )


def publish_coverage(feed: DataFrame, stations: DataFrame, path: str) -> DataFrame:
    """Write the coverage sketches per state and year, and return their estimates at every aggregation level."""
    return sketches.coverage_estimates(
        write_table(sketches.coverage_sketches(feed, stations), path)
    )
