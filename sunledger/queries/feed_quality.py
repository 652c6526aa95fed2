"""Queries that deduplicate, validate and repair the live feed."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sunledger.operators import feed_quality, hourly
from sunledger.plans import feed_tables
from sunledger.queries.sql_views import LATEST_READINGS_CTE, positive, usable
from sunledger.sources.tables import read_table
from sunledger.workspace import new_scratch_path

FIRST_LOAD_AT = datetime.datetime(2020, 1, 1, tzinfo=datetime.UTC)


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hourly_readings")


def current_readings_merge(
    spark: SparkSession, data_dir: str, first_load_at: datetime.datetime = FIRST_LOAD_AT
) -> DataFrame:
    """Upsert the feed in two batches, split at first_load_at, and return the latest reading per station-hour.

    A reading is replaced only by one with a higher ID, so merges are idempotent and order-independent.
    Readings without a valid date and hour are quarantined.
    """
    feed_df = _read_feed(spark, data_dir)
    current_readings = feed_tables.CurrentReadings(
        spark, new_scratch_path(spark, "current-readings")
    )
    is_first_batch = col("received_at") < first_load_at
    current_readings.merge(feed_df.filter(is_first_batch))
    current_readings.merge(feed_df.filter(~is_first_batch))
    return current_readings.read().select(
        "station",
        "obs_date",
        "obs_hour",
        "reading_id",
        "glo_mod",
        "meas_glo",
        "received_at",
    )


CURRENT_READINGS_MERGE_SQL = f"""
WITH {LATEST_READINGS_CTE}
SELECT station, obs_date, obs_hour, reading_id, glo_mod, meas_glo, timezone('UTC', received_at) AS received_at
FROM settled"""


def measure_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of each station's values in the raw feed.

    Returns one row per station, year and measure. Each value is counted in exactly one category: null, non-finite,
    missing-value sentinel, other negative, zero or positive.
    """
    return feed_quality.profile_completeness(_read_feed(spark, data_dir))


MEASURE_COMPLETENESS_SQL = f"""
SELECT station, year, measure, count(*) FILTER (x IS NULL) AS n_null,
       count(*) FILTER (NOT isfinite(x)) AS n_not_finite, count(*) FILTER (x = -9900) AS n_marker,
       count(*) FILTER (isfinite(x) AND x < 0 AND x <> -9900) AS n_negative, count(*) FILTER (x = 0) AS n_zero,
       count(*) FILTER {positive("x")} AS n_positive, max(x) FILTER {positive("x")} AS max_value
FROM hourly_readings
UNPIVOT INCLUDE NULLS (
    x FOR measure IN (glo_mod, dir_mod, dif_mod, meas_glo, meas_dir, meas_dif, precip_water, aod))
GROUP BY ALL"""


def physical_limit_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate readings against physical limits and return the rule violations.

    Radiation must not exceed its extraterrestrial value, diffuse must not exceed global, and the components must sum
    to global within a tolerance. Writes a clean table and a quarantine table.
    """
    return feed_tables.screen_physical_limits(
        _read_feed(spark, data_dir), new_scratch_path(spark, "screened")
    )


PHYSICAL_LIMIT_VIOLATIONS_SQL = f"""
WITH readings AS (SELECT DISTINCT * FROM hourly_readings),
tested AS (
    SELECT reading_id, 'global_above_etr' AS rule, station, glo_mod AS observed, etr AS expected FROM readings
    UNION ALL SELECT reading_id, 'direct_above_etrn', station, dir_mod, etrn FROM readings
    UNION ALL SELECT reading_id, 'diffuse_above_global', station, dif_mod, glo_mod FROM readings
    UNION ALL SELECT reading_id, 'closure', station, glo_mod, round(dir_mod * cos(radians(zenith)) + dif_mod, 3)
              FROM readings WHERE zenith >= 0 AND zenith < 90 AND {usable("dir_mod")} AND {usable("dif_mod")})
FROM tested
WHERE {usable("observed")} AND {usable("expected")}
  AND IF(rule = 'closure', abs(observed - expected) > 50, observed > expected)"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late-arriving readings per station, to help decide when a day can be treated as final.

    A reading is late if its station had already sent a later hour, and a correction if it had already sent the same
    hour.
    """
    return feed_quality.late_arrivals(_read_feed(spark, data_dir))


LATE_ARRIVALS_SQL = """
WITH readings AS (
    SELECT DISTINCT station, reading_id, obs_date + to_hours(obs_hour) AS observed_at
    FROM hourly_readings WHERE obs_date IS NOT NULL AND obs_hour BETWEEN 1 AND 24),
timed AS (
    SELECT *, max(observed_at) OVER (PARTITION BY station ORDER BY reading_id) AS newest,
           nullif(date_diff('hour', observed_at, newest), 0) AS late_hours,
           reading_id > min(reading_id) OVER (PARTITION BY station, observed_at) AS corrects
    FROM readings)
SELECT station, count(*) AS n_readings, count(late_hours) AS n_late, count(*) FILTER (corrects) AS n_corrections,
       max(late_hours) AS max_late_hours, avg(late_hours) AS mean_late_hours
FROM timed GROUP BY ALL"""


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how corrections changed each station's annual energy, to assess the reliability of initial readings.

    Returns one row per station and calendar year, with the totals before and after corrections.
    """
    return feed_quality.correction_impact(_read_feed(spark, data_dir))


CORRECTION_IMPACT_SQL = f"""
WITH versions AS (
    SELECT station, obs_date, obs_hour, list(IF({usable("glo_mod")}, glo_mod, NULL) ORDER BY reading_id) AS sent
    FROM (SELECT DISTINCT * FROM hourly_readings) WHERE obs_date IS NOT NULL AND obs_hour BETWEEN 1 AND 24
    GROUP BY ALL)
SELECT station, year(obs_date)::INT AS year, count(*) AS n_hours, count(*) FILTER (len(sent) > 1) AS n_resent,
       count(*) FILTER (sent[1] IS DISTINCT FROM sent[-1]) AS n_changed,
       sum(sent[1]) AS first_total, sum(sent[-1]) AS final_total
FROM versions GROUP BY ALL"""

_STEPS_CTE = f"""{LATEST_READINGS_CTE},
steps AS (
    SELECT *, lag(hour_start) OVER in_time AS previous_start, lag(glo_mod) OVER in_time AS previous_glo,
           date_diff('hour', previous_start, hour_start) - 1 AS n_absent
    FROM present WINDOW in_time AS (PARTITION BY station ORDER BY hour_start))"""


def largest_ramps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three largest ramps per station and calendar year, the worst cases for grid balancing.

    A ramp is the change in global radiation between two consecutive hours. Ramps are ranked by absolute value.
    """
    return hourly.largest_ramps(_read_feed(spark, data_dir))


LARGEST_RAMPS_SQL = f"""
WITH {_STEPS_CTE}
SELECT station, year(obs_date)::INT AS year,
       row_number() OVER (
           PARTITION BY station, year(obs_date) ORDER BY abs(glo_mod - previous_glo) DESC, hour_start
       )::INT AS rank,
       obs_date, obs_hour, glo_mod - previous_glo AS change
FROM steps WHERE n_absent = 0 QUALIFY rank <= 3"""


def hourly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, end and length of every gap in each station's hourly series.

    An hour is missing if it has no reading or its latest reading has invalid global radiation. Only runs of missing
    hours between two valid hours count as gaps.
    """
    return hourly.find_gaps(_read_feed(spark, data_dir))


HOURLY_GAPS_SQL = f"""
WITH {_STEPS_CTE},
holes AS (
    SELECT *, previous_start + to_hours(1) AS opens, hour_start - to_hours(1) AS closes
    FROM steps WHERE n_absent > 0)
SELECT station, opens::DATE AS first_date, hour(opens)::INT + 1 AS first_hour,
       closes::DATE AS last_date, hour(closes)::INT + 1 AS last_hour, n_absent AS n_hours
FROM holes"""


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a gap-filled hourly series for simulations and return the interpolated hours.

    Gaps of one to three hours are filled by linear interpolation. Longer gaps are left unfilled.
    """
    return feed_tables.publish_repaired_series(
        _read_feed(spark, data_dir), new_scratch_path(spark, "repaired")
    )


FILL_SHORT_GAPS_SQL = f"""
WITH {_STEPS_CTE},
holes AS (SELECT *, unnest(range(1, n_absent + 1)) AS step FROM steps WHERE n_absent BETWEEN 1 AND 3)
SELECT station, (previous_start + to_hours(step))::DATE AS obs_date,
       hour(previous_start + to_hours(step))::INT + 1 AS obs_hour,
       previous_glo + (glo_mod - previous_glo) * step / (n_absent + 1) AS glo_mod, n_absent::INT AS gap_hours
FROM holes"""
