"""Solar climate statistics for stations and states: daily aggregates, normals, extremes and trends.

Windows and arrays hold one station's deduplicated days, months or years, so the date range bounds their size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    cume_dist,
    expr,
    month,
    row_number,
    struct,
    timestamp_seconds,
    trunc,
    try_divide,
    unix_date,
    year,
)

from sunledger.functions.dates import hour_index
from sunledger.functions.values import null_if_invalid
from sunledger.operators.feed import (
    DAY_KEY,
    latest_rows,
    latest_readings_by_day,
    sum_non_null,
    usable_hours,
)
from sunledger.operators.lookup import aggregate_matching_keys
from sunledger.operators.ordering import top_n_per_group
from sunledger.operators.stations import state_label

# Minimum direct irradiance for an hour to count as sunshine (WMO definition), in W/m².
SUNSHINE_THRESHOLD = 120

# Years are tied if their distances from the long-term distribution differ by no more than this.
TYPICAL_MONTH_TIE_TOLERANCE = 1e-12


def daily_insolation(feed: DataFrame) -> DataFrame:
    """Compute energy, peak hour, sunshine hours and clearness index per station day from valid values."""
    measures = ("glo_mod", "dir_mod", "dif_mod", "etr")
    # Deduplicating the measures as one struct is twice as fast as using 96 aggregates, too many for codegen.
    daily_df = latest_readings_by_day(
        feed.withColumn(
            "hours", struct(*(null_if_invalid(name).alias(name) for name in measures))
        ),
        "hours",
    )
    daily_df = daily_df.select(*DAY_KEY, *(f"hours.{name}" for name in measures))
    glo_sum, etr_sum = (
        sum_non_null(
            f"zip_with(glo_mod, etr, (a, b) -> IF(a + b IS NULL, NULL, {arg}))"
        )
        for arg in "ab"
    )
    return daily_df.selectExpr(
        *DAY_KEY,
        "size(array_compact(glo_mod)) AS n_hours",
        *(
            f"{sum_non_null(f'{name}_mod')} AS {name}_wh"
            for name in ("glo", "dir", "dif")
        ),
        "int(array_position(glo_mod, array_max(glo_mod))) AS peak_hour",
        f"size(filter(dir_mod, value -> value >= {SUNSHINE_THRESHOLD})) AS sunshine_hours",
        f"try_divide({glo_sum}, {etr_sum}) AS clearness",
    )


def _with_year_month(df: DataFrame) -> DataFrame:
    return df.withColumns({"year": year("obs_date"), "month": month("obs_date")})


def monthly_means(daily_df: DataFrame) -> DataFrame:
    """Count complete days and average their totals per station, year and month."""
    by_month = _with_year_month(daily_df).groupBy("station", "year", "month")
    return by_month.agg(expr("count(*) AS n_days"), expr("avg(total) AS mean_total"))


def monthly_anomalies(daily_df: DataFrame) -> DataFrame:
    """Compare each monthly mean with the station's ``normal``: its mean for that month across all years."""
    month_window = Window.partitionBy("station", "month")
    return (
        monthly_means(daily_df)
        .withColumns(
            {
                "n_years": count("*").over(month_window),
                "normal": avg("mean_total").over(month_window),
            }
        )
        .withColumn("share_of_normal", try_divide("mean_total", "normal"))
    )


def diurnal_profile(feed: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation and maximum of global radiation per station, calendar month and hour."""
    return (
        _with_year_month(usable_hours(feed))
        .groupBy("station", "month", "obs_hour")
        .agg(
            expr("count(*) AS n_readings"),
            expr("avg(glo_mod) AS mean_glo"),
            expr("stddev_samp(glo_mod) AS stddev_glo"),
            expr("max(glo_mod) AS max_glo"),
        )
    )


def exceedance_levels(
    daily_df: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return the highest daily total reached on at least each given percentage of days, per station and month."""
    monthly_df = (
        _with_year_month(daily_df)
        .groupBy("station", "month")
        .agg(
            expr("count(*) AS n_days"),
            expr("sort_array(collect_list(total), false) AS falling"),
        )
    )
    level_exprs = (
        f"element_at(falling, int(({p} * n_days + 99) div 100)) AS p{p}"
        for p in percents
    )
    return monthly_df.selectExpr("station", "month", "n_days", *level_exprs)


def rolling_means(
    daily_df: DataFrame, window_sizes: Sequence[int] = (7, 30)
) -> DataFrame:
    """Compute the count and mean total of complete days over trailing windows, sized in calendar days."""
    date_window = Window.partitionBy("station").orderBy("day_no")
    rolling_cols = []
    for window_size in window_sizes:
        frame = date_window.rangeBetween(1 - window_size, 0)
        rolling_cols.append(
            count("*").over(frame).cast("int").alias(f"n_{window_size}")
        )
        rolling_cols.append(avg("total").over(frame).alias(f"mean_{window_size}"))
    return daily_df.withColumn("day_no", unix_date("obs_date")).select(
        *DAY_KEY, "total", *rolling_cols
    )


def dark_spells(daily_df: DataFrame, threshold_ratio: float = 0.5) -> DataFrame:
    """Find runs of consecutive complete days below ``threshold_ratio`` times the station's monthly normal."""
    normal = avg("total").over(Window.partitionBy("station", month("obs_date")))
    dark_days_df = daily_df.withColumn("normal", normal).filter(
        col("total") < col("normal") * threshold_ratio
    )
    # Gaps and islands: date minus row number is constant across consecutive days, so it identifies the run.
    run_id = unix_date("obs_date") - row_number().over(
        Window.partitionBy("station").orderBy("obs_date")
    )
    spells_df = (
        dark_days_df.withColumn("run", run_id)
        .groupBy("station", "run")
        .agg(
            expr("min(obs_date) AS first_date"),
            expr("max(obs_date) AS last_date"),
            expr("int(count(*)) AS n_days"),
            expr("sum(normal - total) AS deficit"),
        )
    )
    return spells_df.drop("run")


def seasonal_sen_slope(daily_df: DataFrame) -> DataFrame:
    """Compute each station's seasonal Sen slope: the median annual change between the same month of any two years.

    Slopes are computed from monthly means, so their count depends only on how many years a station covers:
    under 60,000 for a century. They stay in a single row and are never joined or exploded.
    """
    series_df = (
        monthly_means(daily_df)
        .groupBy("station", "month")
        .agg(expr("sort_array(collect_list(struct(year, mean_total))) AS means"))
        .filter("size(means) > 1")
    )
    slopes = expr(
        """flatten(transform(means, (later, n_earlier) -> transform(slice(means, 1, n_earlier),
               earlier -> (later.mean_total - earlier.mean_total) / (later.year - earlier.year))))"""
    )
    slopes_df = (
        series_df.withColumn("slopes", slopes)
        .groupBy("station")
        .agg(
            expr("sort_array(flatten(collect_list(slopes))) AS slopes"),
            expr("sum(size(slopes)) AS n_pairs"),
            expr("min(array_min(means.year)) AS first_year"),
            expr("max(array_max(means.year)) AS last_year"),
        )
    )
    median = "(slopes[int((n_pairs - 1) div 2)] + slopes[int(n_pairs div 2)]) / 2"
    return slopes_df.selectExpr(
        "station", "n_pairs", f"{median} AS slope", "first_year", "last_year"
    )


def typical_months(daily_df: DataFrame) -> DataFrame:
    """Select the year closest to the long-term distribution for each station and calendar month.

    The ``distance`` is the Finkelstein-Schafer statistic of the daily totals.
    """
    month_window = Window.partitionBy("station", "month")
    long_term_cdf = cume_dist().over(month_window.orderBy("total"))
    year_cdf = cume_dist().over(
        Window.partitionBy("station", "month", "year").orderBy("total")
    )
    distances_df = (
        _with_year_month(daily_df)
        .withColumn("long_term", long_term_cdf)
        .withColumn("that_year", year_cdf)
        .groupBy("station", "month", "year")
        .agg(
            expr("avg(abs(that_year - long_term)) AS distance"),
            expr("count(*) AS n_days"),
        )
        .withColumns(
            {
                "n_years": count("*").over(month_window),
                "least": F.min("distance").over(month_window),
            }
        )
    )
    closest_df = distances_df.filter(
        expr("distance - least") <= TYPICAL_MONTH_TIE_TOLERANCE
    )
    return top_n_per_group(closest_df, ["station", "month"], ["year"]).drop(
        "least", "rank"
    )


def typical_hours(feed: DataFrame, months_df: DataFrame) -> DataFrame:
    """Return the latest reading, with all columns, for each hour of the station months in ``months_df``."""
    month_keys_df = months_df.selectExpr(
        "station", "make_date(year, month, 1) AS month_start"
    )
    readings_df = feed.withColumn("month_start", trunc("obs_date", "month"))
    return aggregate_matching_keys(readings_df, month_keys_df, latest_rows).drop(
        "month_start"
    )


def radiation_rollup(feed: DataFrame, stations_df: DataFrame) -> DataFrame:
    """Sum positive global radiation by state, year and month, with subtotals and a grand total."""
    monthly_df = (
        _with_year_month(usable_hours(feed).filter("glo_mod > 0"))
        .groupBy("station", "year", "month")
        .agg(expr("sum(glo_mod) AS total"), expr("count(*) AS n_readings"))
    )
    rollup_df = (
        monthly_df.join(stations_df.select("station", "state"), "station", "left")
        .withColumn("state", state_label())
        .rollup("state", "year", "month")
        .agg(
            expr(
                "array('month', 'year', 'state', 'all')[bit_count(grouping_id())] AS level"
            ),
            expr("sum(total) AS total"),
            expr("sum(n_readings) AS n_readings"),
            expr("count(DISTINCT station) AS n_stations"),
        )
    )
    return rollup_df.select(
        "level", "state", "year", "month", "total", "n_readings", "n_stations"
    )


def state_hourly_series(feed: DataFrame, stations_df: DataFrame) -> DataFrame:
    """Aggregate global radiation by state and UTC hour, using only stations with a valid time zone."""
    valid_stations_df = stations_df.filter("timezone BETWEEN -12 AND 14").select(
        "station", "timezone", state_label().alias("state")
    )
    hour_end = timestamp_seconds((hour_index() + 1 - col("timezone")) * 3600).alias(
        "hour_end"
    )
    return (
        usable_hours(feed)
        .join(valid_stations_df, "station")
        .groupBy("state", hour_end)
        .agg(
            expr("count(*) AS n_stations"),
            expr("avg(glo_mod) AS mean_glo"),
            expr("min(glo_mod) AS min_glo"),
            expr("max(glo_mod) AS max_glo"),
        )
    )
