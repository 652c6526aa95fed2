"""Hourly time series operations per station: ramp detection, gap detection and interpolation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, last

from sunledger.functions.dates import date_of_index, hour_of_index
from sunledger.operators.feed import station_days
from sunledger.operators.ordering import top_n_per_group

# Linear interpolation is a poor fit for the diurnal cycle over longer gaps.
MAX_GAP_HOURS = 3


def usable_hours_with_lag(feed: DataFrame) -> DataFrame:
    """Return each hour that has a usable ``glo_mod``, with its ``hour_no`` and the station's previous usable hour.

    ``previous_no`` and ``previous_glo`` are null for a station's first hour. Lags within a day are read from
    the daily array, so the window runs over days and only carries forward each day's last usable hour.
    """
    days = (
        station_days(feed)
        .selectExpr(
            "station",
            "obs_date",
            "hours",
            "unix_date(obs_date) * 24L AS midnight",
            "array_compact(transform(hours, (value, slot) -> IF(value IS NULL, NULL, slot))) AS slots",
        )
        .withColumn("last_slot", expr("try_element_at(slots, -1)"))
    )
    preceding_window = (
        Window.partitionBy("station")
        .orderBy("obs_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    days_with_lag = days.withColumns(
        {
            "carried_no": last(expr("midnight + last_slot"), ignorenulls=True).over(
                preceding_window
            ),
            "carried_glo": last(expr("hours[last_slot]"), ignorenulls=True).over(
                preceding_window
            ),
        }
    )
    return days_with_lag.selectExpr(
        "*", "posexplode(slots) AS (place, slot)"
    ).selectExpr(
        "station",
        "obs_date",
        "slot + 1 AS obs_hour",
        "midnight + slot AS hour_no",
        "hours[slot] AS glo_mod",
        "IF(place = 0, carried_no, midnight + get(slots, place - 1)) AS previous_no",
        "IF(place = 0, carried_glo, hours[get(slots, place - 1)]) AS previous_glo",
    )


def largest_ramps(feed: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` largest changes by magnitude between consecutive hours, per station and year."""
    ramps = (
        usable_hours_with_lag(feed)
        .filter("hour_no = previous_no + 1")
        .selectExpr("*", "year(obs_date) AS year", "glo_mod - previous_glo AS change")
    )
    top_ramps = top_n_per_group(
        ramps, ["station", "year"], [F.abs("change").desc(), "hour_no"], top_n
    )
    return top_ramps.select("station", "year", "rank", "obs_date", "obs_hour", "change")


def find_gaps(feed: DataFrame) -> DataFrame:
    """Return each run of missing hours between two usable hours of a station."""
    gap_start = expr("previous_no + 1")
    gap_end = expr("hour_no - 1")
    return (
        usable_hours_with_lag(feed)
        .filter(gap_start <= gap_end)
        .select(
            "station",
            date_of_index(gap_start).alias("first_date"),
            hour_of_index(gap_start).alias("first_hour"),
            date_of_index(gap_end).alias("last_date"),
            hour_of_index(gap_end).alias("last_hour"),
            expr("hour_no - previous_no - 1 AS n_hours"),
        )
    )


def interpolate_gaps(feed: DataFrame, max_gap_hours: int = MAX_GAP_HOURS) -> DataFrame:
    """Return the usable hours, with gaps of up to ``max_gap_hours`` linearly interpolated and flagged as ``filled``."""
    gap_length = "hour_no - previous_no - 1"
    expanded_hours = (
        usable_hours_with_lag(feed)
        .withColumn(
            "gap", expr(f"int(IF({gap_length} <= {max_gap_hours:d}, {gap_length}, 0))")
        )
        .withColumn("back", expr("explode(sequence(0, gap))"))
    )
    hour_no = expr("hour_no - back")
    return expanded_hours.select(
        "station",
        date_of_index(hour_no).alias("obs_date"),
        hour_of_index(hour_no).alias("obs_hour"),
        expr(
            "IF(back = 0, glo_mod, glo_mod + (previous_glo - glo_mod) * back / (gap + 1)) AS glo_mod"
        ),
        expr("IF(back = 0, NULL, gap) AS gap_hours"),
        expr("back > 0 AS filled"),
    )
