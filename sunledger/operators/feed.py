"""Deduplicate the live feed, which contains late, duplicate and corrected hourly readings.

For each station, date and hour, the latest reading is the one with the highest ``reading_id``. Most hours arrive
once, so map-side aggregation would hold a whole split in memory for little gain; rows are first shuffled into
partitions of bounded size instead. After deduplication a station has at most 366 days a year regardless of
input volume, which makes the per-station windows in the other operators safe.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from sunledger.functions.dates import HOURS_PER_DAY
from sunledger.functions.values import null_if_invalid
from sunledger.operators.dealing import repartition_by_key

DAY_KEY = ("station", "obs_date")
HOUR_KEY = (*DAY_KEY, "obs_hour")

IDS_PER_RUN = 1024


def has_valid_hour() -> Column:
    """Check whether a reading has a date and an hour from 1 to 24. The result is never null."""
    return expr(
        "obs_date IS NOT NULL AND obs_hour IS NOT NULL AND obs_hour BETWEEN 1 AND 24"
    )


def latest_readings(
    feed: DataFrame,
    *columns: str,
    also: Sequence[Column] = (),
    n_rows: int | None = None,
) -> DataFrame:
    """Return ``columns`` from the latest reading of each station hour, partitioned by station day.

    Rows with the same id are exact duplicates, so aggregating per column never mixes two readings. ``also`` adds
    aggregates over all rows of the hour. Partitions are sized from ``n_rows``, or by counting the feed if omitted.
    """
    latest_cols = (expr(f"max_by({name}, reading_id) AS {name}") for name in columns)
    return (
        repartition_by_key(feed.filter(has_valid_hour()), *DAY_KEY, n_rows=n_rows)
        .groupBy(*HOUR_KEY)
        .agg(*latest_cols, *also)
    )


def _get_latest_rows(feed: DataFrame, *key: str) -> DataFrame:
    # Aggregating thirty columns as one struct is twice as fast, and the output is sorted, giving smaller files.
    value_cols = ", ".join(name for name in feed.columns if name not in key)
    latest_df = feed.groupBy(*key).agg(
        expr(f"max_by(struct({value_cols}), reading_id) AS others")
    )
    return latest_df.selectExpr(
        *(name if name in key else f"others.{name}" for name in feed.columns)
    )


def latest_rows(feed: DataFrame, together: Sequence[str] = HOUR_KEY) -> DataFrame:
    """Return the latest reading of each station hour, with all columns.

    The result is partitioned by ``together``, which must be all or part of ``HOUR_KEY``.
    """
    return _get_latest_rows(
        repartition_by_key(feed.filter(has_valid_hour()), *together), *HOUR_KEY
    )


def distinct_readings(
    feed: DataFrame, in_runs: bool = False, n_rows: int | None = None
) -> DataFrame:
    """Deduplicate by ``reading_id``, keeping all columns. Corrections have their own ids and are retained.

    The result is partitioned by id, ready for a join. With ``in_runs`` it is partitioned by ranges of consecutive
    ids instead, for smaller shuffles and files. Pass ``n_rows``, if known, to avoid a scan to count the feed.
    """
    if not in_runs:
        return _get_latest_rows(
            repartition_by_key(feed, "reading_id", n_rows=n_rows), "reading_id"
        )
    bucketed_df = feed.withColumn("_run", expr(f"reading_id div {IDS_PER_RUN}"))
    return _get_latest_rows(
        repartition_by_key(bucketed_df, "_run", n_rows=n_rows), "_run", "reading_id"
    ).drop("_run")


def latest_readings_by_day(feed: DataFrame, *columns: str) -> DataFrame:
    """Return one row per station day, with each given column as an array of 24 latest hourly values, null if missing.

    Deduplicating a whole day in one row takes one less shuffle than doing so by hour, and 24 times fewer rows.
    """

    def build_hourly_array(name: str) -> Column:
        hour_exprs = (
            f"max_by({name}, reading_id) FILTER (WHERE obs_hour = {idx + 1})"
            for idx in range(HOURS_PER_DAY)
        )
        return expr(f"array({', '.join(hour_exprs)}) AS {name}")

    return (
        feed.filter(has_valid_hour())
        .groupBy(*DAY_KEY)
        .agg(*map(build_hourly_array, columns))
    )


def sum_non_null(array_expr: str) -> str:
    """Build a SQL expression that sums an array's non-null values, or is null if there are none."""
    return f"aggregate({array_expr}, double(NULL), (sum, value) -> coalesce(sum + value, sum, value))"


def station_days(feed: DataFrame) -> DataFrame:
    """Return each station day's valid ``glo_mod`` values as ``hours``, and their ``total`` if all 24 are present."""
    daily_df = latest_readings_by_day(
        feed.withColumn("hours", null_if_invalid("glo_mod")), "hours"
    )
    return daily_df.withColumn(
        "total", expr(" + ".join(f"hours[{idx}]" for idx in range(HOURS_PER_DAY)))
    )


def complete_days(feed: DataFrame) -> DataFrame:
    """Return the station days with a valid ``glo_mod`` in all 24 ``hours``, and their ``total``."""
    return station_days(feed).filter("total IS NOT NULL")


def usable_hours(feed: DataFrame) -> DataFrame:
    """Return the station hours whose latest ``glo_mod`` is valid."""
    hourly_df = station_days(feed).selectExpr(
        *DAY_KEY, "posexplode(hours) AS (slot, glo_mod)"
    )
    return hourly_df.filter("glo_mod IS NOT NULL").selectExpr(
        *DAY_KEY, "slot + 1 AS obs_hour", "glo_mod"
    )
