"""Queries on station sensor quality and calibration."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.operators import sensors
from sunledger.operators.homogenize import homogenize
from sunledger.queries.sql_views import LATEST_READINGS_CTE, positive
from sunledger.sources.tables import read_table


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hourly_readings")


def model_versus_measured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias, RMSE and correlation of modelled against measured radiation.

    One row per station and component, over hours where both values are positive and the measurement passed QC.
    """
    return sensors.model_agreement(_read_feed(spark, data_dir))


_PAIRS_CTE = f"""{LATEST_READINGS_CTE},
components AS (
    SELECT station, obs_date, 'glo' AS component, glo_mod AS x, meas_glo AS y, meas_glo_flag AS flag FROM settled
    UNION ALL SELECT station, obs_date, 'dir', dir_mod, meas_dir, meas_dir_flag FROM settled
    UNION ALL SELECT station, obs_date, 'dif', dif_mod, meas_dif, meas_dif_flag FROM settled),
pairs AS (FROM components WHERE {positive("x")} AND {positive("y")} AND flag IN (1, 2, 3))"""

MODEL_VERSUS_MEASURED_SQL = f"""
WITH {_PAIRS_CTE}
SELECT station, component, count(*) AS n_pairs, avg(y) AS mean_measured, avg(x - y) AS bias,
       sqrt(avg((x - y) ** 2)) AS rmse,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS correlation
FROM pairs GROUP BY ALL"""


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stuck sensors: runs of four or more consecutive hours with an identical positive measurement.

    Each run includes the number of hours that the station flagged as failed.
    """
    return sensors.find_stuck_runs(_read_feed(spark, data_dir))


STUCK_SENSOR_RUNS_SQL = f"""
WITH {LATEST_READINGS_CTE},
breaks AS (
    SELECT *, (lag(meas_glo) OVER in_time = meas_glo
               AND lag(hour_start) OVER in_time = hour_start - to_hours(1)) IS NOT TRUE AS starts_run
    FROM settled WHERE {positive("meas_glo")} WINDOW in_time AS (PARTITION BY station ORDER BY hour_start)),
runs AS (SELECT *, sum(starts_run::INT) OVER (PARTITION BY station ORDER BY hour_start) AS run FROM breaks)
SELECT station, min(obs_date) AS first_date, arg_min(obs_hour, hour_start) AS first_hour, count(*) AS n_hours,
       min(meas_glo) AS value, count(*) FILTER (meas_glo_flag BETWEEN 4 AND 98) AS n_flagged
FROM runs GROUP BY station, run HAVING count(*) >= 4"""


def sensor_gain_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate when each sensor was most likely replaced or recalibrated, and its gain before and after.

    The change point is the best two-segment, piecewise constant fit to the daily measured-to-modelled radiation
    ratios, with at least five days per segment.
    """
    return sensors.detect_gain_shift(_read_feed(spark, data_dir))


SENSOR_GAIN_SHIFT_SQL = f"""
WITH {_PAIRS_CTE},
ratios AS (SELECT station, obs_date, sum(y) / sum(x) AS ratio FROM pairs WHERE component = 'glo' GROUP BY ALL),
sides AS (
    SELECT cut.station, cut.obs_date AS shift_date, d.obs_date < cut.obs_date AS earlier,
           count(*) AS n, avg(d.ratio) AS level, count(*) * var_pop(d.ratio) AS squares
    FROM ratios cut JOIN ratios d USING (station) GROUP BY ALL HAVING n >= 5),
cuts AS (
    SELECT station, sum(n)::BIGINT AS n_days, shift_date, max(level) FILTER (earlier) AS ratio_before,
           max(level) FILTER (NOT earlier) AS ratio_after
    FROM sides GROUP BY station, shift_date HAVING count(*) = 2
    QUALIFY sum(squares) <= min(sum(squares)) OVER (PARTITION BY station) + 1e-9)
FROM cuts QUALIFY shift_date = min(shift_date) OVER (PARTITION BY station)"""


def robust_sensor_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's gain relative to the model, using a fit that is robust to outliers.

    gain is the Huber estimate and plain_gain is the least-squares estimate. A large difference suggests faults.
    """
    return sensors.robust_gain(_read_feed(spark, data_dir))


def homogenize_measured_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled hourly global, direct and diffuse series, rescaled to the current sensor gain.

    Every significant gain shift is corrected. The source column indicates whether an hour was measured or imputed
    from the model, from neighbouring stations or, as a last fallback, from the station's seasonal normal.
    """
    return homogenize(
        _read_feed(spark, data_dir), read_table(spark, data_dir, "stations")
    )
