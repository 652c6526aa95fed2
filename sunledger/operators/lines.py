"""Parse observation files into lines and readings. All transformations here are narrow (no shuffles)."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr, isnull, posexplode, split, when

from sunledger.functions.dates import WINTER_MONTHS, in_months
from sunledger.functions.parsing import (
    csv_field,
    has_field,
    is_simple_numeric_line,
    parse_date,
    parse_hour,
    parse_number,
    parse_typed,
    split_lines,
)
from sunledger.functions.records import get_lineage_columns
from sunledger.schemas import MEASURE_FIELDS, OBSERVATION_FIELDS, field_index

HEADER_PREFIX = "YYYY-MM-DD"
DEFAULT_MEASURE = field_index("glo_mod")


def explode_lines(files: DataFrame) -> DataFrame:
    """Return one row per non-empty ``line`` of each file. ``line_no`` is 1-based and counts empty lines."""
    metadata_cols = [name for name in files.columns if name != "content"]
    lines = files.select(
        *metadata_cols, posexplode(split_lines("content")).alias("line_no", "line")
    )
    return lines.filter("line != ''").selectExpr(
        *metadata_cols, "line_no + 1 AS line_no", "line"
    )


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Drop header lines, wherever they appear in the file."""
    return lines.filter(f"NOT startswith(line, '{HEADER_PREFIX}')")


def data_lines(files: DataFrame) -> DataFrame:
    """Return the non-empty, non-header lines of each file."""
    return filter_data_lines(explode_lines(files))


def tag_lines(lines: DataFrame) -> DataFrame:
    """Key each line by its file's ``year``, with ``value`` formatted as ``<station>,<line>``."""
    return lines.selectExpr("year", "concat(station, ',', line) AS value")


def _with_field(
    lines: DataFrame, name: str, index: int, parser: Callable[[str], Column]
) -> DataFrame:
    # Spark inlines a column's expression into every filter that uses it. Wrapping it in explode parses it only once.
    return lines.withColumn(name, csv_field("line", index)).withColumn(
        name, explode(array(parser(name)))
    )


def extract_measure(lines: DataFrame, index: int = DEFAULT_MEASURE) -> DataFrame:
    """Add field ``index`` as ``value``, or null if it is missing or non-numeric."""
    return _with_field(lines, "value", index, parse_number)


def parse_dates(lines: DataFrame) -> DataFrame:
    """Add field 0 as ``obs_date``, or null if it is not a valid date."""
    return _with_field(lines, "obs_date", 0, parse_date)


def parse_hours(lines: DataFrame) -> DataFrame:
    """Add field 1 as ``obs_hour``, or null if it is not a whole hour."""
    return _with_field(lines, "obs_hour", 1, parse_hour)


def has_positive_value() -> Column:
    """Check whether ``value`` is positive, which excludes night-time readings, missing-value sentinels and NaN."""
    return expr("nanvl(value, 0D) > 0")


def filter_positive(readings: DataFrame) -> DataFrame:
    """Keep readings with a positive ``value``; only these count towards totals."""
    return readings.filter(has_positive_value())


def filter_season(
    readings: DataFrame, months: Collection[int] = WINTER_MONTHS
) -> DataFrame:
    """Keep readings dated in one of ``months``, regardless of year."""
    return readings.filter(in_months("obs_date", months))


def extract_seasonal_readings(
    files: DataFrame,
    index: int = DEFAULT_MEASURE,
    months: Collection[int] = WINTER_MONTHS,
) -> DataFrame:
    """Return the data lines with a positive measure and a date in ``months``."""
    positive_readings = filter_positive(extract_measure(data_lines(files), index))
    return filter_season(parse_dates(positive_readings), months)


def validate_lines(files: DataFrame, index: int = DEFAULT_MEASURE) -> DataFrame:
    """Return each data line with ``value``, ``obs_date`` and a ``fault`` code: short, bad_number, bad_date or null.

    Dates are validated only for positive values, so a night-time line with a malformed date is not flagged.
    """
    value_fault = when(has_field("line", index), "bad_number").otherwise("short")
    fault = when(isnull("value"), value_fault).when(
        has_positive_value() & isnull("obs_date"), "bad_date"
    )
    return parse_dates(extract_measure(data_lines(files), index)).withColumn(
        "fault", fault
    )


def line_source_columns(files: DataFrame) -> list[str]:
    """Return the lineage columns that trace a line to its source file, identified by file id or by archive."""
    return [*get_lineage_columns(files), "line_no", "station", "year"]


def rejected_lines(files: DataFrame, index: int = DEFAULT_MEASURE) -> DataFrame:
    """Return the data lines that fail validation, with their lineage columns and rejection ``reason``."""
    invalid_lines = validate_lines(files, index).filter("fault IS NOT NULL")
    return invalid_lines.selectExpr(
        *line_source_columns(files), "fault AS reason", "line"
    )


def parse_observations(lines: DataFrame) -> DataFrame:
    """Add all 26 fields of each data line as typed columns. Missing or malformed fields become null."""
    measures = {
        name: parse_typed(f"get(fields, {field_index(name)})", data_type, plain="plain")
        for name, data_type in MEASURE_FIELDS.items()
    }
    temp_cols = {
        "fields": split("line", ",", len(OBSERVATION_FIELDS) + 1),
        "plain": is_simple_numeric_line("line"),
    }
    return (
        parse_hours(parse_dates(lines))
        .withColumns(temp_cols)
        .withColumns(measures)
        .drop(*temp_cols)
    )
