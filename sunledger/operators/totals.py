"""Seasonal totals, top station per year and data quality counters for the stored files."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, concat_ws, desc, expr, when

from sunledger.functions.dates import WINTER_MONTHS, in_months
from sunledger.functions.formatting import format_as_string
from sunledger.functions.records import get_lineage_columns
from sunledger.operators.lines import (
    DEFAULT_MEASURE,
    validate_lines,
    extract_seasonal_readings,
    has_positive_value,
)
from sunledger.operators.ordering import top_n_per_group
from sunledger.operators.stations import eligible_stations, aggregate_eligible_files
from sunledger.schemas import STATION_FIELDS


def sum_readings(readings: DataFrame, *keys: str | Column) -> DataFrame:
    """Group readings by ``keys`` and return their sum (``total``) and count (``n_readings``)."""
    return readings.groupBy(*keys).agg(
        expr("sum(value) AS total"), expr("count(*) AS n_readings")
    )


def file_totals(readings: DataFrame) -> DataFrame:
    """Compute a partial total for each stored record that has at least one reading."""
    return sum_readings(readings, *get_lineage_columns(readings), "year", "station")


def station_year_totals(partial_totals: DataFrame) -> DataFrame:
    """Merge partial totals into one row per year and station."""
    return partial_totals.groupBy("year", "station").agg(
        expr("sum(total) AS total"), expr("sum(n_readings) AS n_readings")
    )


def winter_totals(files: DataFrame, stations: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum winter radiation per eligible station and year. The year comes from the file, not the line's date."""

    def aggregate(eligible_files: DataFrame) -> DataFrame:
        return sum_readings(
            extract_seasonal_readings(eligible_files), *extra_keys, "year", "station"
        )

    return aggregate_eligible_files(files, eligible_stations(stations), aggregate)


def ranking_order() -> list[Column]:
    """Return the sort order for all rankings: total descending, then station id ascending as a tiebreaker."""
    return [desc("total"), asc("station")]


def top_station_by_year(totals: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the row of the top-ranked station for each year."""
    return top_n_per_group(totals, [*extra_keys, "year"], ranking_order()).drop("rank")


def enrich_winners(winners: DataFrame, stations: DataFrame) -> DataFrame:
    """Left-join station metadata onto the winners, between the year and metric columns (null if unmatched)."""
    metric_cols = [name for name in winners.columns if name not in ("year", "station")]
    return winners.join(stations, "station", "left").select(
        "year", *stations.columns, *metric_cols
    )


def format_winners(winners: DataFrame) -> DataFrame:
    """Add a comma-separated ``value`` column to enriched winners, with the twelve station fields and the total.

    The value is ``?`` if the station id is below 1 or the station has no metadata record.
    """
    fields = {**STATION_FIELDS, "total": "double"}
    text = concat_ws(
        ",", *(format_as_string(name, data_type) for name, data_type in fields.items())
    )
    is_publishable = expr("station > 0 AND classification IS NOT NULL")
    return winners.withColumn("value", when(is_publishable, text).otherwise("?"))


def error_counts() -> list[Column]:
    """Return aggregates that count parse errors by the ``fault`` of validated lines. Short lines are not errors."""
    return [
        expr("count_if(fault = 'bad_date') AS date_parse_error"),
        expr("count_if(fault = 'bad_number') AS data_parse_error"),
    ]


def aggregate_totals_and_errors(
    files: DataFrame,
    eligible: DataFrame,
    field_index: int = DEFAULT_MEASURE,
    months: Collection[int] = WINTER_MONTHS,
) -> DataFrame:
    """Compute the seasonal ``total`` and error counts per eligible station and year in one pass over the files.

    The total is null if no line qualifies. Unlike accumulators, these counts stay correct when tasks are retried.
    """
    total = F.sum(
        when(has_positive_value() & in_months("obs_date", months), col("value"))
    ).alias("total")

    def aggregate(eligible_files: DataFrame) -> DataFrame:
        return (
            validate_lines(eligible_files, field_index)
            .groupBy("year", "station")
            .agg(total, *error_counts())
        )

    return aggregate_eligible_files(files, eligible, aggregate)


def quality_counters(
    files: DataFrame, eligible: DataFrame, station_stats: DataFrame
) -> DataFrame:
    """Return one row counting files from ineligible stations, and date and number parse errors in the other files."""
    file_counts = files.groupBy("station").agg(expr("count(*) AS station_ignored"))
    ignored = file_counts.join(eligible, "station", "left_anti")
    counter_cols = ("station_ignored", "date_parse_error", "data_parse_error")
    return ignored.unionByName(station_stats, allowMissingColumns=True).selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in counter_cols)
    )
