"""Approximate aggregates over the raw feed, using bounded-size sketches that merge before the shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, month, percentile_approx

from sunledger.functions.values import is_positive
from sunledger.operators.feed import has_valid_hour
from sunledger.operators.stations import with_state

QUANTILES = {"q10": 0.1, "q50": 0.5, "q90": 0.9, "q99": 0.99}

# The relative rank error of a quantile is about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# 2^14 HyperLogLog registers: 8 kB per sketch and a standard error of 0.8 percent.
SKETCH_BITS = 14


def irradiance_quantiles(feed: DataFrame, stations: DataFrame) -> DataFrame:
    """Estimate quantiles of daytime global radiation per state and calendar month."""
    daytime = with_state(
        feed.filter("obs_date IS NOT NULL").filter(is_positive("glo_mod")), stations
    )
    estimates = daytime.groupBy("state", month("obs_date").alias("month")).agg(
        count("*").alias("n_readings"),
        percentile_approx("glo_mod", list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "levels"
        ),
    )
    quantile_exprs = (
        f"levels[{index}] AS {name}" for index, name in enumerate(QUANTILES)
    )
    return estimates.selectExpr("state", "month", "n_readings", *quantile_exprs)


def coverage_sketches(feed: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the row count and mergeable HLL sketches of station ``hours`` and ``days`` per state and year."""
    return (
        with_state(feed.filter(has_valid_hour()), stations)
        .groupBy("state", "year")
        .agg(
            expr("count(*) AS n_rows"),
            expr(
                f"hll_sketch_agg(xxhash64(station, obs_date, obs_hour), {SKETCH_BITS}) AS hours"
            ),
            expr(f"hll_sketch_agg(xxhash64(station, obs_date), {SKETCH_BITS}) AS days"),
        )
    )


def coverage_estimates(sketches: DataFrame) -> DataFrame:
    """Roll up the sketches to estimate distinct station hours and days per state and year, per year and overall."""
    estimates = sketches.rollup("year", "state").agg(
        expr("array('state_year', 'year', 'all')[bit_count(grouping_id())] AS level"),
        expr("sum(n_rows) AS n_rows"),
        expr("hll_sketch_estimate(hll_union_agg(hours)) AS station_hours"),
        expr("hll_sketch_estimate(hll_union_agg(days)) AS station_days"),
    )
    return estimates.select(
        "level", "state", "year", "n_rows", "station_hours", "station_days"
    )
