"""Date arithmetic helpers that take column names. All are independent of the session time zone."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr, floor, pmod

WINTER_MONTHS = (12, 1, 2)
HOURS_PER_DAY = 24


def in_months(date_col: str, months: Collection[int] = WINTER_MONTHS) -> Column:
    """Check whether a date falls in one of the given calendar months, regardless of year."""
    return expr(f"month({date_col}) IN ({', '.join(f'{month:d}' for month in months)})")


def season_name(date_col: str) -> Column:
    """Return a date's meteorological season in the northern hemisphere."""
    return expr(
        f"array('winter', 'spring', 'summer', 'autumn')[int(month({date_col}) % 12 div 3)]"
    )


def days_in_winter(year_col: str) -> Column:
    """Return the total number of days in a year's January, February and December."""
    return expr(
        f"IF({year_col} % 4 = 0 AND ({year_col} % 100 != 0 OR {year_col} % 400 = 0), 91, 90)"
    )


def hour_index(date_col: str = "obs_date", hour_col: str = "obs_hour") -> Column:
    """Return the observation's start in hours since the Unix epoch; hour 24 and the next hour 1 are consecutive."""
    return expr(f"unix_date({date_col}) * 24L + {hour_col} - 1")


def date_of_index(index: Column) -> Column:
    """Convert an hour index to a date."""
    return date_from_unix_date(floor(index / HOURS_PER_DAY).cast("int"))


def hour_of_index(index: Column) -> Column:
    """Convert an hour index to the hour of day, from 1 to 24."""
    return (pmod(index, HOURS_PER_DAY) + 1).cast("int")


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / 86400)))"
    )
