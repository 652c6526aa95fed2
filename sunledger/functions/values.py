"""Validation helpers for radiation values. Columns are passed by name.

Spark orders NaN above infinity, so a single upper bound excludes both. The missing-value sentinel is negative.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

MISSING_MARKER = -9900


def is_valid_measurement(col_name: str) -> Column:
    """Check whether a value is finite and non-negative."""
    return expr(f"{col_name} >= 0 AND {col_name} < double('inf')")


def is_positive(col_name: str) -> Column:
    """Check whether a value is finite and greater than zero."""
    return expr(f"{col_name} > 0 AND {col_name} < double('inf')")


def null_if_invalid(col_name: str) -> Column:
    """Replace invalid measurements with null."""
    return when(is_valid_measurement(col_name), col(col_name))


def flag_passed(col_name: str) -> Column:
    """Check whether the station's quality flag marks a measurement as passed."""
    return expr(f"{col_name} BETWEEN 1 AND 3")


def flag_failed(col_name: str) -> Column:
    """Check whether the station's quality flag marks a measurement as failed. Flag 99 means missing, not failed."""
    return expr(f"{col_name} BETWEEN 4 AND 98")


def correlation(x_col: str, y_col: str) -> Column:
    """Aggregate the Pearson correlation, returning null if either column is constant, where ``corr`` would raise.

    The two columns must be null in the same rows.
    """
    return expr(
        f"""CASE WHEN min({x_col}) < max({x_col}) AND min({y_col}) < max({y_col})
            THEN try_divide(covar_pop({x_col}, {y_col}), stddev_pop({x_col}) * stddev_pop({y_col})) END"""
    )
