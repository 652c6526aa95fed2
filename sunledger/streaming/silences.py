"""Inactivity alerts for stations that stop sending readings.

The table stores each station's silences: long gaps between two readings, and the unbounded gaps before its first
reading and after its last. A new reading can only shorten or split the gap it falls into, however late it arrives,
which a watermarked session window would miss. Closed gaps are partitioned by start and end year, so a batch rewrites
only the partitions that overlap its years and the partition of unbounded gaps. Updates are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lead, when
from pyspark.sql.streaming import DataStreamWriter

from sunledger.functions.dates import utc_date
from sunledger.sources.batch_table import BatchTable
from sunledger.streaming.runner import foreach_batch_writer
from sunledger.workspace import temporary_tables

SILENCE_HOURS = 36

_SILENCE_MICROS = SILENCE_HOURS * 3600 * 10**6

# Sentinels for unbounded silences: the missing endpoint in microseconds, and the partition year.
_INFINITY_MICROS = 2**61
_ENDLESS = 0


def silences_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the table of station silences with their ``alert`` status: closed, open or null."""
    timestamps_ddl = "last_heard timestamp, heard_again timestamp"
    schema = (
        f"station bigint, {timestamps_ddl}, alert string, first_year int, last_year int"
    )
    return BatchTable(spark, path, schema, partition_by=("first_year", "last_year"))


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Read the closed and open alerts. ``heard_again`` is null for open alerts."""
    return (
        silences_table(spark, path)
        .read()
        .filter("alert IS NOT NULL")
        .select("station", "last_heard", "heard_again")
    )


def aggregate_activity_intervals(feed: DataFrame) -> DataFrame:
    """Aggregate rows into activity intervals, bucketed by the silence threshold so none can contain a silence."""
    time_bucket = expr(
        f"unix_micros(received_at) - pmod(unix_micros(received_at), {_SILENCE_MICROS}) AS stretch"
    )
    activity_df = feed.groupBy(
        "station", F.year(utc_date("received_at")).alias("year"), time_bucket
    ).agg(
        expr("unix_micros(min(received_at)) AS first"),
        expr("unix_micros(max(received_at)) AS last"),
    )
    return activity_df.drop("stretch")


def subtract_activity_intervals(
    silences: DataFrame, activity_df: DataFrame
) -> DataFrame:
    """Subtract activity intervals from silences. A station with no silences is new and starts with an unbounded one."""
    new_stations = (
        activity_df.select("station").distinct().join(silences, "station", "left_anti")
    )
    boundaries = silences.unionByName(
        new_stations, allowMissingColumns=True
    ).selectExpr(
        "station",
        f"""stack(2, coalesce(unix_micros(last_heard), -{_INFINITY_MICROS}), 1,
                     coalesce(unix_micros(heard_again), {_INFINITY_MICROS}), -1) AS (first, falls_silent)""",
    )
    events = boundaries.withColumn("last", col("first")).unionByName(
        activity_df.drop("year"), allowMissingColumns=True
    )
    station_window = Window.partitionBy("station").orderBy("first")
    gaps = events.select(
        "station",
        F.sum("falls_silent").over(station_window).alias("is_silent"),
        F.max("last").over(station_window).alias("start"),
        lead("first").over(station_window).alias("end"),
    )
    return gaps.filter(f"is_silent > 0 AND end - start > {_SILENCE_MICROS}").selectExpr(
        "station",
        f"timestamp_micros(nullif(start, -{_INFINITY_MICROS})) AS last_heard",
        f"timestamp_micros(nullif(end, {_INFINITY_MICROS})) AS heard_again",
    )


def update_alerts(batch: DataFrame, path: str) -> None:
    """Update silences and alerts from one batch, using the latest arrival time seen so far as the current time."""
    table = silences_table(batch.sparkSession, path)
    with temporary_tables(batch.sparkSession) as materialize:
        activity_df = materialize(aggregate_activity_intervals(batch))
        years = {_ENDLESS, *activity_df.agg(collect_set("year")).first()[0]}
        folders = table.folders(
            lambda first, last: any(int(first) <= year <= int(last) for year in years)
        )
        remaining_silences = materialize(
            subtract_activity_intervals(table.read(folders), activity_df)
        )
        now_micros = remaining_silences.selectExpr(
            "coalesce(max(unix_micros(last_heard)), 0)"
        ).first()[0]
        is_closed = expr("last_heard < heard_again")
        is_overdue = expr(
            f"{now_micros}L - unix_micros(last_heard) > {_SILENCE_MICROS}"
        )
        derived_columns = {
            "alert": when(is_closed, "closed").when(is_overdue, "open"),
            "first_year": when(is_closed, F.year(utc_date("last_heard"))).otherwise(
                _ENDLESS
            ),
            "last_year": when(is_closed, F.year(utc_date("heard_again"))).otherwise(
                _ENDLESS
            ),
        }
        table.replace(remaining_silences.withColumns(derived_columns), folders)


def track_silences(feed: DataFrame, path: str) -> DataStreamWriter:
    """Incrementally update the inactivity alerts."""
    return foreach_batch_writer(
        feed.select("station", "received_at"),
        path,
        lambda batch: update_alerts(batch, path),
    )
