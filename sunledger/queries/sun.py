"""Queries on the solar position reported by stations."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.operators import sun
from sunledger.queries.sql_views import SEASON_EXPR, LATEST_READINGS_CTE, usable
from sunledger.sources.tables import read_table


def station_clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check reported solar positions against registered locations to detect incorrect time zones and longitudes.

    One row per station with valid coordinates, a time zone and daylight readings. Offsets over 30 minutes are suspect.
    """
    return sun.clock_audit(
        read_table(spark, data_dir, "hourly_readings"),
        read_table(spark, data_dir, "stations"),
    )


def best_panel_tilt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the optimal south-facing panel tilt per station and season, as horizontal totals understate winter sun.

    Tilts are evaluated in five-degree steps. The result includes the energy at the best tilt and for a flat panel.
    """
    return sun.best_tilts(read_table(spark, data_dir, "hourly_readings"))


BEST_PANEL_TILT_SQL = f"""
WITH {LATEST_READINGS_CTE},
planes AS (
    SELECT *, radians(zenith) AS z, unnest(range(0, 91, 5))::INT AS tilt FROM present
    WHERE zenith >= 0 AND zenith < 90 AND azimuth BETWEEN 0 AND 360 AND {usable("dir_mod")} AND {usable("dif_mod")}),
sums AS (
    SELECT station, {SEASON_EXPR} AS season, count(*) AS n_hours, tilt,
           sum(dir_mod * greatest(cos(z) * cos(t) + sin(z) * sin(t) * cos(radians(azimuth - 180)), 0)
               + dif_mod * (1 + cos(t)) / 2 + 0.2 * glo_mod * (1 - cos(t)) / 2) AS tilted_wh
    FROM (SELECT *, radians(tilt) AS t FROM planes) GROUP BY ALL)
SELECT *, first(tilted_wh) OVER (PARTITION BY station, season ORDER BY tilt) AS flat_wh FROM sums
QUALIFY row_number() OVER (PARTITION BY station, season ORDER BY tilted_wh DESC, tilt) = 1"""
