"""Parsers for the station CSV files. Columns are passed by name; malformed text yields null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Accepted field formats. Spark's casts alone are more permissive ("inf", hexadecimal, padded integers).
INTEGER_FORMAT = r"\A[+-]?\d++\z"
NUMBER_FORMAT = r"\A[\x00-\x20]*+[+-]?(?:(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?[dDfF]?|NaN|Infinity)[\x00-\x20]*+\z"
DATE_FORMAT = r"\A[ \t]*+(\d{1,4})-(\d{1,4})-(\d{1,4})(?!\d)"
ISO_DATE_FORMAT = r"\A\d{4}-\d\d-\d\d\z"
HOUR_FORMAT = r"\A(?:0?[1-9]|1\d|2[0-4]):00\z"


def split_lines(content: str) -> Column:
    """Decode UTF-8 bytes and split them into lines on LF, CR and CRLF only. Invalid bytes become U+FFFD.

    A trailing line ending produces an empty last element.
    """
    # Splitting on a single character is three times as fast as on a regex, and most files contain no CR.
    text = f"make_valid_utf8(string({content}))"
    normalized = rf"IF(contains(string({content}), '\r'), regexp_replace({text}, '\r\n?', '\n'), {text})"
    return expr(rf"split({normalized}, '\n')")


def csv_field(line: str, index: int) -> Column:
    """Return field ``index`` of an unquoted CSV line, or an empty string if missing. Later fields are not scanned."""
    if index < 0:
        raise ValueError(f"fields are numbered from 0, got {index}")
    if index == 0:
        return expr(f"substring_index({line}, ',', 1)")
    padded = f"concat({line}, repeat(',', {index}))"
    return expr(
        f"substring_index(substring_index({padded}, ',', {index + 1}), ',', -1)"
    )


def has_field(line: str, index: int) -> Column:
    """Check whether the line has a field at ``index``, ignoring trailing empty fields."""
    return expr(rf"{line} RLIKE r'\A(?:[^,]*+,){{{index}}},*+[^,]'")


def is_simple_numeric_line(line: str) -> Column:
    """Check whether all fields contain only digits, periods, colons and minus signs, with no empty interior field.

    For such fields Spark's casts accept exactly the formats above, so per-field validation can be skipped.
    """
    return expr(rf"{line} RLIKE r'\A[0-9,.:-]*+\z' AND NOT contains({line}, ',,')")


def _if_matches_sql(
    text: str, pattern: str, value_sql: str, plain: str = "false"
) -> str:
    return f"CASE WHEN {plain} OR {text} RLIKE r'{pattern}' THEN {value_sql} END"


def parse_integer(text: str, data_type: str = "int", plain: str = "false") -> Column:
    """Parse ASCII digits with an optional sign as an integer that fits in ``data_type``."""
    return expr(
        _if_matches_sql(text, INTEGER_FORMAT, f"try_cast({text} AS {data_type})", plain)
    )


def parse_number(text: str, data_type: str = "double", plain: str = "false") -> Column:
    """Parse a decimal, ``NaN`` or ``Infinity``, allowing surrounding whitespace and a type suffix as in ``4d``."""
    return expr(
        _if_matches_sql(text, NUMBER_FORMAT, f"try_cast({text} AS {data_type})", plain)
    )


def parse_date(text: str) -> Column:
    """Parse a leading year-month-day date. Out-of-range months and days roll over: 2017-11-31 becomes 2017-12-01."""
    year, month, day = (
        f"try_cast(regexp_extract({text}, r'{DATE_FORMAT}', {n}) AS int)"
        for n in (1, 2, 3)
    )
    lenient_date = (
        f"date_add(add_months(make_date({year}, 1, 1), {month} - 1), {day} - 1)"
    )
    # Fast path: nearly all dates are valid ISO dates and only need a cast.
    iso_date = _if_matches_sql(text, ISO_DATE_FORMAT, f"try_cast({text} AS date)")
    return expr(
        f"coalesce({iso_date}, {_if_matches_sql(text, DATE_FORMAT, lenient_date)})"
    )


def parse_hour(text: str) -> Column:
    """Parse a whole hour from ``1:00`` to ``24:00`` as an integer."""
    return expr(
        _if_matches_sql(
            text, HOUR_FORMAT, f"try_cast(substring_index({text}, ':', 1) AS int)"
        )
    )


def parse_typed(text: str, data_type: str, plain: str = "false") -> Column:
    """Parse a field as ``data_type``. For booleans, only the exact string ``1`` is true.

    ``plain`` may name a column holding the result of ``is_simple_numeric_line`` for the field's line.
    """
    match data_type:
        case "string":
            return expr(text)
        case "boolean":
            return expr(f"{text} = '1'")
        case "float" | "double":
            return parse_number(text, data_type, plain)
        case "smallint" | "int" | "bigint":
            return parse_integer(text, data_type, plain)
    raise ValueError(f"no text format for type {data_type}")
