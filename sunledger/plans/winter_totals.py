"""Winter totals updated incrementally from new archives, without rescanning the store."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.operators.archives import find_pending_archives, unpack_station_years
from sunledger.operators.lines import extract_seasonal_readings
from sunledger.operators.stations import eligible_stations, keep_eligible
from sunledger.operators.totals import (
    station_year_totals,
    sum_readings,
    top_station_by_year,
    winter_totals,
)
from sunledger.sources.batch_table import BatchTable
from sunledger.workspace import checkpoint_to_shared_folder

TOTALS_SCHEMA = "year int, station bigint, total double, n_readings bigint"

_KEY = ["year", "station"]
_JOURNAL_SCHEMA = "archive string, landed_at timestamp, is_final boolean"


class WinterTotals:
    """Two tables in one folder: ``totals`` per eligible station and year, and the yearly ``winners``.

    The names of merged archives are committed atomically with their totals, so no archive is double-counted.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.totals = BatchTable(spark, f"{folder}/totals", TOTALS_SCHEMA, key=_KEY)
        self.winners = BatchTable(spark, f"{folder}/winners", TOTALS_SCHEMA)

    def build(self, files: DataFrame, stations: DataFrame) -> None:
        """Bootstrap the totals from the stored files, unless the table already has a committed version."""
        if not self.totals.version():
            self.totals.replace(winter_totals(files, stations))

    def merge(self, landed: DataFrame, stations: DataFrame) -> DataFrame:
        """Merge new archives, refresh the winners, and return all totals with their ``change`` type."""
        previous_totals = self.totals.read()
        archives = find_pending_archives(
            landed, self.totals.read_journal(_JOURNAL_SCHEMA)
        )
        if archives is not None:
            self._add(archives, eligible_stations(stations), previous_totals)
        current_totals = self.totals.read()
        self.winners.replace(top_station_by_year(current_totals))

        change_sql = """CASE WHEN n_before IS NULL THEN 'inserted'
                         WHEN n_readings > n_before THEN 'updated'
                         ELSE 'unchanged' END"""
        joined = current_totals.join(
            previous_totals.selectExpr(*_KEY, "n_readings AS n_before"), _KEY, "left"
        )
        return joined.selectExpr(*current_totals.columns, f"{change_sql} AS change")

    def _add(
        self, archives: DataFrame, eligible: DataFrame, previous_totals: DataFrame
    ) -> None:
        readings = extract_seasonal_readings(
            unpack_station_years(archives).select("archive", *_KEY, "content")
        )
        deltas = checkpoint_to_shared_folder(
            keep_eligible(sum_readings(readings, "archive", *_KEY), eligible)
        )
        updates = station_year_totals(
            previous_totals.join(deltas, _KEY, "left_semi").unionByName(
                deltas.drop("archive")
            )
        )
        # Archives that contributed no readings, such as corrupt ones, are retried when they land again.
        counted_archives = deltas.selectExpr("archive", "true AS is_final").distinct()
        journal = (
            archives.drop("content")
            .join(counted_archives, "archive", "left")
            .fillna(False)
        )
        self.totals.upsert(updates, journal)
