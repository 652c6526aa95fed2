"""Data quality checks on the keyed store: duplicates, coverage and reconciliation with the live feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    sha2,
    struct,
    when,
    year,
)

from sunledger.functions.dates import in_months, days_in_winter
from sunledger.functions.records import get_lineage_columns, record_id
from sunledger.functions.values import MISSING_MARKER, null_if_invalid
from sunledger.operators import lines
from sunledger.operators.feed import (
    DAY_KEY,
    HOUR_KEY,
    has_valid_hour,
    latest_readings,
    latest_readings_by_day,
)
from sunledger.operators.lookup import aggregate_matching_keys
from sunledger.operators.totals import file_totals
from sunledger.schemas import OBSERVATION_FIELDS

_KEY = ["station", "year"]

# A complete line has at least a character and a separator per field, so tasks can be sized without parsing files.
_MIN_LINE_BYTES = 2 * len(OBSERVATION_FIELDS)


def fingerprint() -> list[Column]:
    """Return ``n_bytes`` and ``sha256`` columns for a record's content, used to compare copies of a store."""
    return [
        expr("bigint(octet_length(content)) AS n_bytes"),
        expr("sha2(content, 256) AS sha256"),
    ]


def record_sizes() -> list[Column]:
    """Return aggregate expressions for the record count ``n_records`` and total size ``n_bytes``."""
    return [
        expr("count(*) AS n_records"),
        expr("sum(octet_length(content)) AS n_bytes"),
    ]


def _compare_file_versions(files: DataFrame) -> DataFrame:
    versions = files.groupBy(*_KEY).agg(
        count("*").alias("n_files"),
        count_distinct(sha2("content", 256)).alias("n_versions"),
        F.max(record_id(files)).alias("newest"),
    )
    totals = (
        file_totals(lines.extract_seasonal_readings(files))
        .groupBy(*_KEY)
        .agg(
            F.sum("total").alias("total_all"),
            F.max(struct(record_id(files).alias("record"), "total")).alias(
                "last_counted"
            ),
        )
    )
    return versions.join(totals, _KEY, "left").selectExpr(
        *_KEY,
        "n_files",
        "n_versions",
        *(f"newest.{name} AS newest_{name}" for name in get_lineage_columns(files)),
        "coalesce(total_all, 0D) AS total_all",
        "IF(last_counted.record = newest, last_counted.total, 0D) AS total_newest",
    )


def repeated_station_years(files: DataFrame) -> DataFrame:
    """Find station-years with multiple files, with winter totals for all files and for the latest file only."""
    duplicate_keys = files.groupBy(*_KEY).count().filter("count > 1").drop("count")
    return aggregate_matching_keys(files, duplicate_keys, _compare_file_versions)


def coverage(files: DataFrame, stations: DataFrame) -> DataFrame:
    """Count the days covered per station and stored year, including station-years with no files."""
    date_counts = (
        lines.parse_dates(lines.data_lines(files)).groupBy(*_KEY, "obs_date").count()
    )
    in_year = expr("year(obs_date) = year")
    day_coverage = date_counts.groupBy(*_KEY).agg(
        count_if(in_year).alias("n_days"),
        count_if(in_year & in_months("obs_date")).alias("n_winter_days"),
        F.sum(when(~in_year, col("count"))).alias("n_misfiled"),
    )
    file_counts = files.groupBy(*_KEY).agg(count("*").alias("n_files"))

    all_stations = (
        stations.selectExpr("station", "true AS known")
        .unionByName(file_counts.selectExpr("station", "false AS known"))
        .groupBy("station")
        .agg(bool_or("known").alias("known"))
    )
    # The collected set of years is small: it has only as many elements as one station has output rows.
    years = file_counts.agg(collect_set("year")).scalar()
    station_years = all_stations.withColumn("years", years).selectExpr(
        "station", "explode(years) AS year", "known"
    )

    counts = (
        station_years.join(file_counts, _KEY, "left")
        .join(day_coverage, _KEY, "left")
        .fillna(0)
    )
    winter_share = (col("n_winter_days") / days_in_winter("year")).alias("winter_share")
    return counts.select(
        *_KEY, "known", "n_files", "n_days", "n_winter_days", winter_share, "n_misfiled"
    )


def _normalize_unusable(col_name: str) -> Column:
    """Replace invalid values with the ``MISSING_MARKER`` sentinel, reserving null for hours with no record."""
    return coalesce(null_if_invalid(col_name), lit(MISSING_MARKER))


def _stored_hours(files: DataFrame) -> DataFrame:
    """Return the ``stored`` value of each station hour, from its last line in the latest file that contains it."""
    valid_lines = lines.parse_hours(lines.parse_dates(lines.data_lines(files))).filter(
        has_valid_hour()
    )
    # Use (record id, line number) as the reading id, so stored lines are deduplicated like feed readings.
    line_id = record_id(files).withField("line_no", col("line_no")).alias("reading_id")
    readings = lines.extract_measure(valid_lines).select(
        *HOUR_KEY, line_id, _normalize_unusable("value").alias("stored")
    )
    hours = latest_readings_by_day(readings, "stored").selectExpr(
        *DAY_KEY, "posexplode(stored) AS (slot, stored)"
    )
    return hours.filter("stored IS NOT NULL").selectExpr(
        *DAY_KEY, "slot + 1 AS obs_hour", "stored"
    )


def reconcile(files: DataFrame, feed: DataFrame) -> DataFrame:
    """Count matching, mismatched, store-only and feed-only hours per station and year.

    Stored hours are unioned with the feed and matched during its deduplication, avoiding another shuffle for a join.
    Hours with a null station never match.
    """
    feed_readings = feed.select(*HOUR_KEY, "reading_id", "glo_mod")
    n_bytes = files.agg(*record_sizes()).first().n_bytes or 0
    estimated_rows = feed_readings.count() + n_bytes // _MIN_LINE_BYTES
    hours = latest_readings(
        feed_readings.unionByName(_stored_hours(files), allowMissingColumns=True),
        "glo_mod",
        also=[
            expr("max(stored) AS stored"),
            expr("bool_or(stored IS NULL) AS in_feed"),
        ],
        # Each hour holds both store and feed values, so inflate the estimate to give each task fewer hours.
        n_rows=estimated_rows * 4 // 3,
    )
    in_both = expr("in_feed AND stored IS NOT NULL AND station IS NOT NULL")
    return (
        hours.withColumns({"sent": _normalize_unusable("glo_mod"), "in_both": in_both})
        .groupBy("station", year("obs_date").alias("year"))
        .agg(
            expr("count_if(in_both AND stored = sent) AS n_equal"),
            expr("count_if(in_both AND stored != sent) AS n_different"),
            expr("count_if(NOT in_both AND stored IS NOT NULL) AS n_store_only"),
            expr("count_if(NOT in_both AND in_feed) AS n_feed_only"),
        )
    )
