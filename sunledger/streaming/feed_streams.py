"""Streaming jobs for the live feed. Rows can arrive months late, so none of these jobs sets a watermark."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    datediff,
    window,
    year,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from sunledger.functions.dates import utc_date
from sunledger.functions.values import null_if_invalid
from sunledger.operators.feed import (
    DAY_KEY,
    distinct_readings,
    latest_readings_by_day,
    sum_non_null,
)
from sunledger.operators.stations import with_state
from sunledger.schemas import HOURLY_READINGS
from sunledger.sources.batch_table import BatchTable
from sunledger.streaming.runner import COMPACT_AFTER, foreach_batch_writer
from sunledger.workspace import temporary_tables

HEALTH_WINDOW = "24 hours"
HEALTH_SLIDE = "6 hours"
STALE_AFTER_DAYS = 2

_SLOTS = ("ids", "hours")


def _month_key(date: Column) -> Column:
    """Return a date's month partition key as an integer such as 202012, or 0 for null."""
    return zeroifnull(year(date) * 100 + F.month(date))


def readings_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the table of deduplicated readings, partitioned by UTC arrival ``month``."""
    schema = f"{HOURLY_READINGS}, month int"
    return BatchTable(
        spark, path, schema, partition_by=("month",), compact_after=COMPACT_AFTER
    )


def append_new_readings(batch: DataFrame, path: str) -> None:
    """Append the readings that are not already in the table.

    Duplicates share the original's arrival time, so only the batch's month partitions are scanned, and Parquet
    statistics prune each to the batch's id range for that month. The aggregation that computes these ranges also
    counts the rows, so the batch is read only once more, for the write.
    """
    table = readings_table(batch.sparkSession, path)
    incoming_df = batch.withColumn("month", _month_key(utc_date("received_at")))
    id_ranges = (
        incoming_df.groupBy("month")
        .agg(F.min("reading_id"), F.max("reading_id"), F.count("*"))
        .collect()
    )
    if not id_ranges:
        return
    months = {month for month, *_ in id_ranges}
    in_range = " OR ".join(
        f"month = {month} AND reading_id BETWEEN {low} AND {high}"
        for month, low, high, _ in id_ranges
    )
    existing_ids = (
        table.read(table.folders(lambda month: int(month) in months))
        .filter(in_range)
        .select("reading_id")
    )
    deduplicated_df = distinct_readings(
        incoming_df, n_rows=sum(count for *_, count in id_ranges)
    )
    # Force a sort-merge join: ids compress so well that Spark would otherwise broadcast millions of them.
    table.append(
        deduplicated_df.join(existing_ids.hint("merge"), "reading_id", "left_anti")
    )


def land_readings(feed: DataFrame, path: str) -> DataStreamWriter:
    """Append each ``reading_id`` to the readings table exactly once, however late its duplicates arrive.

    Deduplicating against the target table avoids keeping every id ever seen in a state store.
    """
    return foreach_batch_writer(
        feed, path, lambda batch: append_new_readings(batch, path)
    )


def daily_energy_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the table of usable hours and energy per station and day, with each hour's latest id and value."""
    metrics_ddl = "n_hours int, glo_wh double, last_reading_id bigint"
    schema = f"station bigint, obs_date date, {metrics_ddl}, ids array<bigint>, hours array<double>, month int"
    return BatchTable(
        spark,
        path,
        schema,
        key=DAY_KEY,
        partition_by=("month",),
        compact_after=COMPACT_AFTER,
    )


def merge_daily_energy(batch: DataFrame, path: str) -> None:
    """Merge a batch with the stored readings, keeping the latest per hour, and upsert the affected days."""
    spark = batch.sparkSession
    table = daily_energy_table(batch.sparkSession, path)
    incoming_df = latest_readings_by_day(
        batch.withColumns(
            {"ids": col("reading_id"), "hours": null_if_invalid("glo_mod")}
        ),
        *_SLOTS,
    )
    with temporary_tables(spark) as materialize:
        incoming_df = materialize(
            incoming_df.withColumn("month", _month_key(col("obs_date")))
        )
        months = set(incoming_df.agg(collect_set("month")).first()[0])
        existing_df = table.read(table.folders(lambda month: int(month) in months))
        joined_df = incoming_df.join(
            existing_df.selectExpr(*DAY_KEY, "ids AS held_ids", "hours AS held_hours"),
            list(DAY_KEY),
            "left",
        )
        keep_existing = "ids[slot] IS NULL OR held_ids[slot] > ids[slot]"
        merge_exprs = (
            f"transform({name}, (new, slot) -> IF({keep_existing}, held_{name}[slot], new)) AS {name}"
            for name in _SLOTS
        )
        daily_df = joined_df.selectExpr(*DAY_KEY, "month", *merge_exprs).selectExpr(
            "*",
            "size(array_compact(hours)) AS n_hours",
            f"{sum_non_null('hours')} AS glo_wh",
            "array_max(ids) AS last_reading_id",
        )
        table.upsert(daily_df.hint("rebalance", "month"))


def track_daily_energy(feed: DataFrame, path: str) -> DataStreamWriter:
    """Incrementally update the daily energy table. Batches merge into the table, so the stream is stateless."""
    return foreach_batch_writer(
        feed, path, lambda batch: merge_daily_energy(batch, path)
    )


def health_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the table of total, unusable and stale row counts per state and sliding arrival window.

    The table is partitioned by the UTC ``year`` of the window start.
    """
    schema = "window_start timestamp, state string, n_rows bigint, n_unusable bigint, n_stale bigint, year int"
    key = ("window_start", "state")
    return BatchTable(
        spark,
        path,
        schema,
        key=key,
        partition_by=("year",),
        compact_after=COMPACT_AFTER,
    )


def track_health(feed: DataFrame, stations: DataFrame, path: str) -> DataStreamWriter:
    """Upsert the windows affected by each batch. The state store holds three counts per ``state`` and window."""
    is_stale = datediff(utc_date("received_at"), "obs_date") > STALE_AFTER_DAYS
    window_counts = (
        with_state(feed, stations)
        .groupBy(
            window("received_at", HEALTH_WINDOW, HEALTH_SLIDE).start.alias(
                "window_start"
            ),
            "state",
        )
        .agg(
            F.count("*").alias("n_rows"),
            count_if(null_if_invalid("glo_mod").isNull()).alias("n_unusable"),
            count_if(is_stale).alias("n_stale"),
        )
        .withColumn("year", year(utc_date("window_start")))
    )
    return foreach_batch_writer(
        window_counts, path, health_table(feed.sparkSession, path).upsert
    )
