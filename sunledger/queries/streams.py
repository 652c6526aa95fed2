"""Backfills for the streaming jobs. Each replays an input table in micro-batches and returns its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from sunledger.operators.store_audit import record_sizes
from sunledger.queries.sql_views import (
    IS_ELIGIBLE,
    PARSED_CTE,
    LATEST_READINGS_CTE,
    usable,
)
from sunledger.sources.store import KeyedStore
from sunledger.sources.tables import read_table, table_path
from sunledger.streaming import feed_streams, silences, store_streams
from sunledger.streaming.runner import run_available_now, replay
from sunledger.workspace import new_scratch_path


def _read_stream(
    spark: SparkSession, data_dir: str, table_name: str, *columns: str
) -> DataFrame:
    df = read_table(spark, data_dir, table_name)
    return replay(
        spark, table_path(data_dir, table_name), df.select(*columns or ["*"]).schema
    )


def stream_ingest_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest as a standing job that follows the landing folder, summed up per station and year.

    Receipts are committed with the records, so a batch that is repeated after a stop adds nothing.
    """
    path = new_scratch_path(spark, "store")
    run_available_now(
        spark,
        store_streams.ingest_continuously(
            _read_stream(spark, data_dir, "landed_files"), path
        ),
    )
    n_records, n_bytes = record_sizes()
    return (
        KeyedStore(spark, path)
        .records()
        .groupBy("station", "year")
        .agg(
            n_records,
            count_distinct("archive").alias("n_archives"),
            n_bytes,
            F.max("landed_at").alias("last_landed"),
        )
    )


def stream_best_winter_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each year's top winter station. Late-arriving files can update any year."""
    path = new_scratch_path(spark, "winners")
    files = _read_stream(spark, data_dir, "station_files")
    stations = read_table(spark, data_dir, "stations")
    run_available_now(spark, store_streams.track_winners(files, stations, path))
    return store_streams.winners_table(spark, path).read()


STREAM_BEST_WINTER_STATION_SQL = f"""
WITH {PARSED_CTE}
SELECT year, station, name, total, n_readings FROM totals JOIN stations USING (station) WHERE {IS_ELIGIBLE}
QUALIFY row_number() OVER (PARTITION BY year ORDER BY total DESC, station) = 1"""


def stream_quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the ranking's data quality counters per UTC arrival date, to show when a bad delivery arrived."""
    path = new_scratch_path(spark, "counters")
    files = _read_stream(spark, data_dir, "station_files")
    stations = read_table(spark, data_dir, "stations")
    run_available_now(spark, store_streams.track_quality(files, stations, path))
    return store_streams.counters_table(spark, path).read()


STREAM_QUALITY_COUNTERS_SQL = f"""
WITH {PARSED_CTE},
files AS (
    SELECT file_id, timezone('UTC', stored_at)::DATE AS stored_date,
           station IN (SELECT station FROM stations WHERE {IS_ELIGIBLE}) AS eligible
    FROM station_files)
SELECT stored_date, count(DISTINCT file_id) AS n_files,
       count(DISTINCT file_id) FILTER (NOT eligible) AS station_ignored,
       count(*) FILTER (eligible AND fault = 'bad_date') AS date_parse_error,
       count(*) FILTER (eligible AND fault = 'bad_number') AS data_parse_error
FROM files LEFT JOIN parsed USING (file_id) GROUP BY ALL"""


def stream_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the raw feed history, deduplicating readings as they arrive.

    Duplicates are dropped no matter how late they arrive. Corrections and invalid readings are retained.
    """
    path = new_scratch_path(spark, "readings")
    run_available_now(
        spark,
        feed_streams.land_readings(
            _read_stream(spark, data_dir, "hourly_readings"), path
        ),
    )
    readings = feed_streams.readings_table(spark, path).read()
    return readings.select(
        "reading_id", "station", "obs_date", "obs_hour", "glo_mod", "received_at"
    )


STREAM_DISTINCT_READINGS_SQL = """
SELECT DISTINCT reading_id, station, obs_date, obs_hour, glo_mod, timezone('UTC', received_at) AS received_at
FROM hourly_readings"""


def stream_daily_insolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily insolation per station. Late readings add to a day and corrections replace earlier values."""
    path = new_scratch_path(spark, "daily-energy")
    feed = _read_stream(
        spark,
        data_dir,
        "hourly_readings",
        "reading_id",
        "station",
        "obs_date",
        "obs_hour",
        "glo_mod",
    )
    run_available_now(spark, feed_streams.track_daily_energy(feed, path))
    return (
        feed_streams.daily_energy_table(spark, path)
        .read()
        .drop("ids", "hours", "month")
    )


STREAM_DAILY_INSOLATION_SQL = f"""
WITH {LATEST_READINGS_CTE}
SELECT station, obs_date, (count(*) FILTER {usable("glo_mod")})::INT AS n_hours,
       sum(glo_mod) FILTER {usable("glo_mod")} AS glo_wh, max(reading_id) AS last_reading_id
FROM settled GROUP BY ALL"""


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received, unusable and stale (over two days old) rows per state in 24-hour sliding windows.

    Windows slide every six hours, aligned to midnight UTC, so each row falls into four windows.
    """
    path = new_scratch_path(spark, "feed-health")
    columns = ("reading_id", "station", "obs_date", "glo_mod", "received_at")
    feed = _read_stream(spark, data_dir, "hourly_readings", *columns)
    stations = read_table(spark, data_dir, "stations")
    run_available_now(spark, feed_streams.track_health(feed, stations, path))
    return feed_streams.health_table(spark, path).read().drop("year")


STREAM_FEED_HEALTH_SQL = f"""
WITH arrivals AS (
    SELECT coalesce(state, '?state?') AS state, obs_date, glo_mod, timezone('UTC', received_at) AS arrived,
           unnest([0, 6, 12, 18]) AS hours_back
    FROM hourly_readings LEFT JOIN stations USING (station))
SELECT time_bucket(to_hours(6), arrived) - to_hours(hours_back) AS window_start, state, count(*) AS n_rows,
       count(*) FILTER ({usable("glo_mod")} IS NOT TRUE) AS n_unusable,
       count(*) FILTER (arrived::DATE - obs_date > 2) AS n_stale
FROM arrivals GROUP BY ALL"""


def stream_station_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of outages, with one row per gap of more than 36 hours without data from a station.

    heard_again is null while the outage is ongoing. The latest received_at serves as the current time, so replays
    produce the same alerts.
    """
    path = new_scratch_path(spark, "silences")
    feed = _read_stream(spark, data_dir, "hourly_readings", "station", "received_at")
    run_available_now(spark, silences.track_silences(feed, path))
    return silences.read_alerts(spark, path)


STREAM_STATION_SILENCES_SQL = """
WITH signs AS (SELECT DISTINCT station, timezone('UTC', received_at) AS last_heard FROM hourly_readings)
SELECT *, lead(last_heard) OVER (PARTITION BY station ORDER BY last_heard) AS heard_again FROM signs
QUALIFY coalesce(heard_again, max(last_heard) OVER ()) > last_heard + to_hours(36)"""
