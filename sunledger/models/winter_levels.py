"""Two-way fixed effects model of winter daily totals: total = station_level + date_effect.

Given the date effects, a station's least-squares level is a simple mean. Substituting it leaves one linear
equation per date, which the conjugate gradient method solves in a few iterations, even when stations' dates
only partly overlap. Each iteration is one aggregation over the stations; only vectors with one value per
winter date, about ninety a year, are collected to the driver.
"""

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    expr,
    from_json,
    lit,
    posexplode,
    size,
    unix_date,
)

from sunledger.errors import DataError
from sunledger.functions.dates import in_months
from sunledger.workspace import checkpoint_to_shared_folder

# Convergence tolerance for the mean residual of every date, in Wh/m².
TOLERANCE = 0.002


def _mean_effect(effects: np.ndarray) -> Column:
    """Average ``effects`` over ``slots``, the indices of the dates on which a station reported."""
    vector = _array_literal(effects)
    return aggregate("slots", lit(0.0), lambda acc, idx: acc + vector[idx]) / size(
        "slots"
    )


def _array_literal(values: np.ndarray) -> Column:
    # Parsing one JSON string gives a single literal of any length; F.array would need a call per element.
    return from_json(lit(json.dumps(values.tolist())), "array<double>")


def _sum_by_date(stations_df: DataFrame, value: Column, n_dates: int) -> np.ndarray:
    """Sum ``value`` for each date over the stations that reported on it."""
    exploded_df = stations_df.select("slots", value.alias("value")).selectExpr(
        "explode(slots) AS slot", "value"
    )
    date_indices, sums = zip(*exploded_df.groupBy("slot").sum("value").collect())
    return np.bincount(date_indices, sums, n_dates)


def _solve_date_effects(
    stations_df: DataFrame, counts: np.ndarray, sums: np.ndarray
) -> np.ndarray:
    n_dates = len(counts)
    effects = np.zeros(n_dates)
    residual = sums - _sum_by_date(stations_df, col("mean_total"), n_dates)
    direction = residual / counts
    sq_norm = residual @ direction
    # In exact arithmetic, convergence takes at most one iteration per date.
    for _ in range(2 * n_dates + 10):
        if np.abs(residual / counts).max() <= TOLERANCE:
            return effects - np.average(effects, weights=counts)
        matvec = counts * direction - _sum_by_date(
            stations_df, _mean_effect(direction), n_dates
        )
        step_size = sq_norm / (direction @ matvec)
        effects += step_size * direction
        residual -= step_size * matvec
        sq_norm, prev_sq_norm = residual @ (residual / counts), sq_norm
        direction = residual / counts + sq_norm / prev_sq_norm * direction
    raise DataError(
        "the winter levels do not converge; look for absurdly large daily totals"
    )


def fit_winter_levels(daily_df: DataFrame) -> DataFrame:
    """Add the least-squares ``station_level`` and ``date_effect`` to each complete winter day.

    The date effects are centred on zero, so levels are comparable as if all stations had reported on all dates.
    """
    winter_df = checkpoint_to_shared_folder(
        daily_df.filter(in_months("obs_date")).select("station", "obs_date", "total")
    )
    date_stats_df = winter_df.groupBy(unix_date("obs_date").alias("day_no")).agg(
        count("*"), F.sum("total")
    )
    date_stats = sorted(date_stats_df.collect())
    if not date_stats:
        return winter_df.selectExpr("*", "total AS station_level", "0D AS date_effect")
    epoch_days, counts, sums = (np.array(column, float) for column in zip(*date_stats))

    dates_df = winter_df.sparkSession.range(1).select(
        posexplode(_array_literal(epoch_days)).alias("slot", "day_no")
    )
    stations_df = checkpoint_to_shared_folder(
        winter_df.join(broadcast(dates_df), expr("unix_date(obs_date) = int(day_no)"))
        .groupBy("station")
        .agg(
            expr("collect_list(struct(slot, obs_date, total)) AS days"),
            expr("avg(total) AS mean_total"),
        )
        .withColumn("slots", col("days.slot"))
    )
    effects = _solve_date_effects(stations_df, counts, sums)
    return (
        stations_df.withColumn(
            "station_level", col("mean_total") - _mean_effect(effects)
        )
        .selectExpr("station", "station_level", "inline(days)")
        .withColumn("date_effect", _array_literal(effects)[col("slot")])
        .select("station", "obs_date", "total", "station_level", "date_effect")
    )
