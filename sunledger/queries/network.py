"""Geospatial queries on the station network."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.operators import network
from sunledger.operators.feed import complete_days
from sunledger.queries.sql_views import (
    IN_WINTER,
    LOCATED_STATIONS_CTE,
    LATEST_READINGS_CTE,
    distance_km,
)
from sunledger.sources.tables import read_table, write_table
from sunledger.workspace import new_scratch_path


def _read_days_and_stations(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return complete_days(read_table(spark, data_dir, "hourly_readings")), read_table(
        spark, data_dir, "stations"
    )


def nearest_measuring_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each station with valid coordinates, find the nearest other station with solar instruments.

    The search is exact and has no distance limit. A large elevation difference indicates a poor match.
    """
    return network.nearest_measuring_stations(read_table(spark, data_dir, "stations"))


NEAREST_MEASURING_STATION_SQL = f"""
WITH {LOCATED_STATIONS_CTE}
SELECT a.station, b.station AS nearest,
       CASE WHEN b.station IS NOT NULL THEN {distance_km("a", "b")} END AS distance_km,
       b.elevation::BIGINT - a.elevation AS elevation_diff
FROM located a LEFT JOIN located b ON b.solar AND a.station <> b.station
QUALIFY row_number() OVER (PARTITION BY a.station ORDER BY round(distance_km, 6), b.station) = 1"""


def colocated_station_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group colocated stations into sites, so a relocated station's history can be read as a single series.

    Sites are the connected components formed by linking stations within 500 m of each other. Each site is identified
    by its lowest station ID.
    """
    return network.assign_sites(read_table(spark, data_dir, "stations"))


COLOCATED_STATION_GROUPS_SQL = f"""
WITH RECURSIVE {LOCATED_STATIONS_CTE},
close AS (SELECT a.station, b.station AS other FROM located a JOIN located b ON {distance_km("a", "b")} <= 0.5),
reached(station, member) AS (
    SELECT station, station FROM stations
    UNION SELECT reached.station, other FROM reached JOIN close ON close.station = member)
SELECT station, min(member) AS site, count(*) AS site_size FROM reached GROUP BY ALL"""


def _neighbours_cte(n_neighbours: int) -> str:
    return f"""{LATEST_READINGS_CTE}, {LOCATED_STATIONS_CTE},
reporting AS (FROM located SEMI JOIN days USING (station)),
neighbours AS (
    SELECT a.station, b.station AS neighbour, {distance_km("a", "b")} AS distance_km
    FROM reporting a JOIN reporting b ON a.station <> b.station
    QUALIFY row_number() OVER (PARTITION BY a.station ORDER BY round(distance_km, 6), b.station) <= {n_neighbours})"""


def neighbour_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the daily totals of nearby stations to show whether they are redundant or complementary.

    Returns one row per reporting station and each of its three nearest neighbours, using days complete at both.
    """
    return network.neighbour_correlation(*_read_days_and_stations(spark, data_dir))


NEIGHBOUR_CORRELATION_SQL = f"""
WITH {_neighbours_cte(3)},
shared AS (
    SELECT a.station, b.station AS neighbour, a.total AS x, b.total AS y FROM days a JOIN days b USING (obs_date))
SELECT station, neighbour, distance_km, count(x) AS n_days,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS correlation
FROM neighbours LEFT JOIN shared USING (station, neighbour) GROUP BY ALL"""


def neighbour_day_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's daily totals from its five nearest reporting stations by inverse distance weighting.

    Each row includes the station's observed total, which is null if that day is missing or incomplete.
    """
    return network.neighbour_estimates(*_read_days_and_stations(spark, data_dir))


NEIGHBOUR_DAY_ESTIMATES_SQL = f"""
WITH {_neighbours_cte(5)},
estimates AS (
    SELECT n.station, obs_date, count(*)::INT AS n_neighbours,
           weighted_avg(total, 1 / greatest(distance_km, 1) ** 2) AS estimate
    FROM neighbours n JOIN days ON days.station = neighbour GROUP BY ALL)
SELECT estimates.*, total FROM estimates LEFT JOIN days USING (station, obs_date)"""


def winter_resource_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a half-degree grid of mean daily winter insolation, for site selection between stations.

    Each grid point averages the stations within 150 km, weighted by inverse squared distance. Points with no
    stations in range are omitted.
    """
    grid_df = network.winter_map(*_read_days_and_stations(spark, data_dir))
    return write_table(grid_df, new_scratch_path(spark, "winter-map"))


WINTER_RESOURCE_MAP_SQL = f"""
WITH {LATEST_READINGS_CTE}, {LOCATED_STATIONS_CTE},
means AS (
    SELECT station, lat, lon, avg(total) AS value FROM days JOIN located USING (station)
    WHERE {IN_WINTER} GROUP BY ALL),
grid AS (SELECT range / 2 AS lat, unnest(range(-360, 360)) / 2 AS lon FROM range(-179, 180)),
near AS (
    SELECT g.lat, g.lon, value, {distance_km("s", "g")} AS km
    FROM means s JOIN grid g ON g.lat BETWEEN s.lat - 1.5 AND s.lat + 1.5)
SELECT lat AS latitude, lon AS longitude, count(*) AS n_stations,
       weighted_avg(value, 1 / greatest(km, 1) ** 2) AS mean_total
FROM near WHERE km <= 150 GROUP BY ALL"""
