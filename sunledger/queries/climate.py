"""Queries that compute solar climate statistics for stations and states from the live feed."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.operators import climate, off_grid
from sunledger.operators.feed import complete_days
from sunledger.plans import feed_tables
from sunledger.queries.sql_views import LATEST_READINGS_CTE, usable
from sunledger.sources.tables import read_table
from sunledger.workspace import new_scratch_path


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hourly_readings")


def daily_insolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the deduplicated feed by station and day, and write the base table used by most reports.

    Includes the valid global, direct and diffuse energy, the peak hour, the sunshine hours, and the clearness index
    (the fraction of extraterrestrial radiation that reached the ground).
    """
    return feed_tables.publish_daily_insolation(
        _read_feed(spark, data_dir), new_scratch_path(spark, "daily")
    )


DAILY_INSOLATION_SQL = f"""
WITH {LATEST_READINGS_CTE},
marked AS (SELECT *, {usable("glo_mod")} AS has_glo, has_glo AND {usable("etr")} AS has_both FROM settled)
SELECT station, obs_date, (count(*) FILTER (has_glo))::INT AS n_hours,
       sum(glo_mod) FILTER (has_glo) AS glo_wh,
       sum(dir_mod) FILTER {usable("dir_mod")} AS dir_wh,
       sum(dif_mod) FILTER {usable("dif_mod")} AS dif_wh,
       first(obs_hour ORDER BY glo_mod DESC, obs_hour) FILTER (has_glo) AS peak_hour,
       (count(*) FILTER (isfinite(dir_mod) AND dir_mod >= 120))::INT AS sunshine_hours,
       sum(glo_mod) FILTER (has_both) / nullif(sum(etr) FILTER (has_both), 0) AS clearness
FROM marked GROUP BY ALL"""


def monthly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's monthly insolation as a fraction of its normal for that calendar month.

    The monthly value is the mean over complete days. The normal is the unweighted mean of that value across years.
    """
    return climate.monthly_anomalies(complete_days(_read_feed(spark, data_dir)))


_MONTHS_CTE = f"""{LATEST_READINGS_CTE},
months AS (SELECT station, year, month, count(*) AS n_days, avg(total) AS mean_total FROM days GROUP BY ALL)"""

MONTHLY_ANOMALIES_SQL = f"""
WITH {_MONTHS_CTE},
normals AS (SELECT station, month, count(*) AS n_years, avg(mean_total) AS normal FROM months GROUP BY ALL)
SELECT *, mean_total / nullif(normal, 0) AS share_of_normal FROM months JOIN normals USING (station, month)"""


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean diurnal profile per station and calendar month, for matching supply with demand.

    Returns one row per station, month and hour, with the mean, standard deviation and maximum of the valid values.
    """
    return climate.diurnal_profile(_read_feed(spark, data_dir))


DIURNAL_PROFILE_SQL = f"""
WITH {LATEST_READINGS_CTE}
SELECT station, month(obs_date)::INT AS month, obs_hour, count(*) AS n_readings,
       avg(glo_mod) AS mean_glo, stddev_samp(glo_mod) AS stddev_glo, max(glo_mod) AS max_glo
FROM present GROUP BY ALL"""


def daily_exceedance_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute P50, P90 and P99 daily yields per station and calendar month, for plant design and financing.

    P90 is the highest total reached on at least 90% of complete days. Levels are observed totals, not interpolated.
    """
    return climate.exceedance_levels(complete_days(_read_feed(spark, data_dir)))


DAILY_EXCEEDANCE_LEVELS_SQL = f"""
WITH {LATEST_READINGS_CTE},
reached AS (
    SELECT *, count(*) OVER (PARTITION BY station, month ORDER BY total DESC) AS n_reaching,
           count(*) OVER (PARTITION BY station, month) AS n
    FROM days)
SELECT station, month, count(*) AS n_days,
       max(total) FILTER (100 * n_reaching >= 50 * n) AS p50,
       max(total) FILTER (100 * n_reaching >= 90 * n) AS p90,
       max(total) FILTER (100 * n_reaching >= 99 * n) AS p99
FROM reached GROUP BY ALL"""


def rolling_insolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete day with its trailing 7-day and 30-day means, which smooth out weather variability.

    Windows span calendar days, so missing days reduce the sample size rather than extend the window.
    """
    return climate.rolling_means(complete_days(_read_feed(spark, data_dir)))


ROLLING_INSOLATION_SQL = f"""
WITH {LATEST_READINGS_CTE}
SELECT d.station, d.obs_date, d.total,
       (count(*) FILTER (d.obs_date - e.obs_date < 7))::INT AS n_7,
       avg(e.total) FILTER (d.obs_date - e.obs_date < 7) AS mean_7,
       count(*)::INT AS n_30, avg(e.total) AS mean_30
FROM days d JOIN days e ON d.station = e.station AND d.obs_date - e.obs_date BETWEEN 0 AND 29
GROUP BY ALL"""


def dark_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive days below half the monthly normal, for battery sizing.

    Returns one row per station and run, with its energy deficit. A missing or incomplete day ends a run.
    """
    return climate.dark_spells(complete_days(_read_feed(spark, data_dir)))


DARK_SPELLS_SQL = f"""
WITH {LATEST_READINGS_CTE},
dark AS (SELECT *, avg(total) OVER (PARTITION BY station, month) AS normal FROM days QUALIFY total < normal / 2),
runs AS (SELECT *, obs_date - row_number() OVER (PARTITION BY station ORDER BY obs_date)::INT AS run FROM dark)
SELECT station, min(obs_date) AS first_date, max(obs_date) AS last_date, count(*)::INT AS n_days,
       sum(normal - total) AS deficit
FROM runs GROUP BY station, run"""


def insolation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's long-term trend in daily insolation, in Wh/m^2 per year.

    Uses the seasonal Sen's slope (the median slope between the same calendar month in different years), which is
    robust to seasonality and outlier years.
    """
    return climate.seasonal_sen_slope(complete_days(_read_feed(spark, data_dir)))


INSOLATION_TREND_SQL = f"""
WITH {_MONTHS_CTE}
SELECT a.station, count(*) AS n_pairs, median((b.mean_total - a.mean_total) / (b.year - a.year)) AS slope,
       min(a.year) AS first_year, max(b.year) AS last_year
FROM months a JOIN months b ON a.station = b.station AND a.month = b.month AND a.year < b.year
GROUP BY ALL"""


def typical_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a typical year for simulations and return the source year selected for each station and month.

    Selects the year whose distribution of daily totals is closest to the long-term distribution. The deduplicated
    readings for the selected months are written to a table.
    """
    return feed_tables.publish_typical_year(
        _read_feed(spark, data_dir), new_scratch_path(spark, "typical-year")
    )


TYPICAL_YEAR_SQL = f"""
WITH {LATEST_READINGS_CTE},
shares AS (
    SELECT d.station, d.month, d.year, d.obs_date, avg((e.total <= d.total)::INT) AS long_term,
           avg((e.total <= d.total)::INT) FILTER (e.year = d.year) AS that_year
    FROM days d JOIN days e ON d.station = e.station AND d.month = e.month GROUP BY ALL),
years AS (
    SELECT station, month, year, avg(abs(that_year - long_term)) AS distance, count(*) AS n_days
    FROM shares GROUP BY ALL),
closest AS (
    SELECT *, count(*) OVER (PARTITION BY station, month) AS n_years FROM years
    QUALIFY distance <= min(distance) OVER (PARTITION BY station, month) + 1e-12)
FROM closest QUALIFY year = min(year) OVER (PARTITION BY station, month)"""


def radiation_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daytime radiation by state, year and month, with a grand total for the network.

    The level column identifies the aggregation level. Distinct station counts are exact at every level.
    """
    return climate.radiation_rollup(
        _read_feed(spark, data_dir), read_table(spark, data_dir, "stations")
    )


RADIATION_ROLLUP_SQL = f"""
WITH {LATEST_READINGS_CTE},
placed AS (
    SELECT station, glo_mod, coalesce(state, '?state?') AS state,
           year(obs_date)::INT AS year, month(obs_date)::INT AS month
    FROM present LEFT JOIN stations USING (station) WHERE glo_mod > 0)
SELECT CASE WHEN month IS NOT NULL THEN 'month' WHEN year IS NOT NULL THEN 'year'
            WHEN state IS NOT NULL THEN 'state' ELSE 'all' END AS level,
       state, year, month, sum(glo_mod) AS total, count(*) AS n_readings, count(DISTINCT station) AS n_stations
FROM placed GROUP BY ROLLUP (state, year, month) HAVING count(*) > 0"""


def state_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly UTC time series per state, so states can be aligned with each other and with load data.

    Local hours are converted using the registry's time zone. Stations without a valid UTC offset are excluded.
    """
    return climate.state_hourly_series(
        _read_feed(spark, data_dir), read_table(spark, data_dir, "stations")
    )


STATE_HOURLY_SERIES_SQL = f"""
WITH {LATEST_READINGS_CTE}
SELECT coalesce(state, '?state?') AS state, hour_start + to_hours(1 - timezone) AS hour_end,
       count(*) AS n_stations, avg(glo_mod) AS mean_glo, min(glo_mod) AS min_glo, max(glo_mod) AS max_glo
FROM present JOIN stations USING (station) WHERE timezone BETWEEN -12 AND 14 GROUP BY 1, 2"""


def off_grid_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate off-grid solar reliability, using the same panel, battery and load at every station.

    Returns one row per station and year, with the loss-of-load hours, the unmet and curtailed energy, and the
    battery charge carried over to the next year.
    """
    return off_grid.off_grid_reliability(_read_feed(spark, data_dir))
