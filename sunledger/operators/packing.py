"""Build observation files from the live feed and from the lines of stored files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, expr, lit, struct, year

from sunledger.functions.records import get_lineage_columns, record_id
from sunledger.operators.dealing import get_num_partitions
from sunledger.operators.feed import DAY_KEY, has_valid_hour, latest_rows
from sunledger.operators.lines import (
    HEADER_PREFIX,
    data_lines,
    parse_dates,
    parse_hours,
)
from sunledger.operators.lookup import skew_safe_join
from sunledger.schemas import MEASURE_FIELDS

HEADER = ",".join([HEADER_PREFIX, "HH:MM (LST)", *MEASURE_FIELDS])

_KEY = ("station", "year")


def _format_observation_line() -> Column:
    measures = ", ".join(f"coalesce(string({name}), '')" for name in MEASURE_FIELDS)
    return expr(f"concat_ws(',', string(obs_date), obs_hour || ':00', {measures})")


def _collect_sorted_lines(*order_by: str) -> Column:
    """Aggregate a group's ``line`` values into an array sorted by ``order_by``."""
    return expr(f"sort_array(collect_list(struct({', '.join(order_by)}, line))).line")


def _build_file_content(*order_by: str, header: bool) -> Column:
    """Aggregate a group's ``line`` values, sorted and newline-terminated, into binary ``content``."""
    lines = _collect_sorted_lines(*order_by)
    return (
        concat_ws("\n", lit(HEADER if header else None), lines, lit(""))
        .cast("binary")
        .alias("content")
    )


def pack_station_years(feed: DataFrame) -> DataFrame:
    """Build one observation file per station and calendar year, with the latest readings in chronological order.

    Nulls are written as empty fields, so values round-trip through a typed load. ``file_id`` is the file's highest
    ``reading_id`` and ``landed_at`` its latest ``received_at``, so a file with later corrections ranks as newer.
    Readings are deduplicated first, so no file exceeds the 8784 data lines of a leap year.
    """
    lines = latest_rows(feed, together=DAY_KEY).withColumn(
        "line", _format_observation_line()
    )
    # Concatenate each day's lines before the shuffle: one string compresses far better than a row per line.
    days = lines.groupBy(*DAY_KEY).agg(
        expr("max(reading_id) AS reading_id"),
        expr("max(received_at) AS received_at"),
        concat_ws("\n", _collect_sorted_lines("obs_hour")).alias("line"),
    )
    return (
        days.withColumn("year", year("obs_date"))
        .repartition(get_num_partitions(feed), *_KEY)
        .groupBy(*_KEY)
        .agg(
            expr("max(reading_id) AS file_id"),
            expr("max(received_at) AS landed_at"),
            _build_file_content("obs_date", header=True),
        )
    )


def parse_lines_with_time(files: DataFrame) -> DataFrame:
    """Return the data lines with ``obs_date`` and ``obs_hour``, each null if it cannot be parsed."""
    return parse_hours(parse_dates(data_lines(files)))


def drop_feed_hours(files: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the stored files for the feed's station-years, removing the lines for hours present in the feed.

    Files with no lines removed keep their original bytes. Files with all data lines removed are dropped.
    """
    valid_feed = feed.filter(has_valid_hour()).withColumn("year", year("obs_date"))
    year_key = struct(*_KEY).alias("key")
    day_key = struct(*_KEY, "obs_date").alias("day")
    keyed_files = files.select("*", year_key, record_id(files).alias("record"))
    matched_files = skew_safe_join(
        keyed_files,
        valid_feed.select(year_key).distinct(),
        "key",
        "left_semi",
        spread_by="record",
    ).drop("key")

    hour_bitmasks = valid_feed.groupBy(day_key).agg(
        expr("bit_or(shiftleft(1, obs_hour)) AS sent_hours")
    )
    lines = skew_safe_join(
        parse_lines_with_time(matched_files).select("*", day_key),
        hour_bitmasks,
        "day",
        "left",
        spread_by="record",
    )
    trimmed_files = (
        lines.withColumn(
            "line", expr("IF(getbit(sent_hours, obs_hour) = 1, NULL, line)")
        )
        .groupBy(*_KEY, "record")
        .agg(
            _build_file_content("line_no", header=True),
            count("line").alias("n_left"),
            count("*").alias("n_lines"),
        )
        .filter("n_left < n_lines")
        .withColumnRenamed("content", "rest")
    )
    remaining_files = matched_files.join(
        trimmed_files, [*_KEY, "record"], "left"
    ).filter("NOT n_left <=> 0")
    return remaining_files.selectExpr(
        *get_lineage_columns(files), *_KEY, "coalesce(rest, content) AS content"
    )


def consolidate(files: DataFrame) -> DataFrame:
    """Compact files into one headerless file per station and year, deduplicated by hour and sorted chronologically.

    For each hour, keeps the last line from the newest file containing it. The output inherits the lineage of the
    newest file that contributed a line. ``n_kept`` and ``n_superseded`` count only lines with a valid date and hour.
    """
    lines = parse_lines_with_time(files).filter(has_valid_hour())
    latest_lines = lines.groupBy(*_KEY, "obs_date", "obs_hour").agg(
        F.max(struct(record_id(files).alias("record"), "line_no", "line")).alias(
            "newest"
        ),
        count("*").alias("n"),
    )
    compacted_files = (
        latest_lines.select("*", "newest.*")
        .repartition(*_KEY)
        .groupBy(*_KEY)
        .agg(
            F.max("record").alias("record"),
            _build_file_content("obs_date", "obs_hour", header=False),
            expr("count(*) AS n_kept"),
            expr("sum(n - 1) AS n_superseded"),
        )
    )
    return compacted_files.select(
        "record.*", *_KEY, "content", "n_kept", "n_superseded"
    )
