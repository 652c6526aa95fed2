"""Sensor checks against the model: agreement metrics, stuck values, gain shifts and calibration."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, lit, row_number, when

from sunledger.functions.dates import date_of_index, hour_index, hour_of_index
from sunledger.functions.values import (
    correlation,
    flag_failed,
    flag_passed,
    is_positive,
)
from sunledger.operators.feed import DAY_KEY, latest_readings
from sunledger.operators.ordering import top_n_per_group, with_preceding_sums

COMPONENTS = ("glo", "dir", "dif")

# Candidate change points are tied if their squared errors differ by at most this much.
CHANGE_POINT_TIE_TOLERANCE = 1e-9

# Residuals beyond this many W/m² incur linear instead of quadratic loss.
HUBER_THRESHOLD = 20


def _valid_reading_pairs(feed: DataFrame, components: Sequence[str]) -> DataFrame:
    """Return the latest readings, nulling each modelled/measured pair unless both are positive and QC passed."""
    masked_cols = {}
    for component in components:
        pair = (f"{component}_mod", f"meas_{component}")
        is_valid = (
            is_positive(pair[0])
            & is_positive(pair[1])
            & flag_passed(f"meas_{component}_flag")
        )
        masked_cols |= {name: when(is_valid, col(name)) for name in pair}
    return latest_readings(feed.withColumns(masked_cols), *masked_cols)


def model_agreement(feed: DataFrame) -> DataFrame:
    """Compute bias, RMSE and correlation of modelled against measured values, per station and component."""
    stack_args = ", ".join(f"'{name}', {name}_mod, meas_{name}" for name in COMPONENTS)
    pairs = _valid_reading_pairs(feed, COMPONENTS).selectExpr(
        "station",
        f"stack({len(COMPONENTS)}, {stack_args}) AS (component, modelled, measured)",
    )
    return (
        pairs.filter("measured IS NOT NULL")
        .groupBy("station", "component")
        .agg(
            expr("count(*) AS n_pairs"),
            expr("avg(measured) AS mean_measured"),
            expr("avg(modelled - measured) AS bias"),
            expr("sqrt(avg((modelled - measured) * (modelled - measured))) AS rmse"),
            correlation("modelled", "measured").alias("correlation"),
        )
    )


def find_stuck_runs(feed: DataFrame, min_hours: int = 4) -> DataFrame:
    """Find runs of consecutive hours in which the global radiation sensor reported the same positive value."""
    measured = (
        latest_readings(feed, "meas_glo", "meas_glo_flag")
        .filter(is_positive("meas_glo"))
        .withColumn("hour_no", hour_index())
    )
    # Gaps and islands: for a given value, hour index minus row number is constant within each run.
    value_window = Window.partitionBy("station", "meas_glo").orderBy("hour_no")
    runs = (
        measured.withColumn("run", col("hour_no") - row_number().over(value_window))
        .groupBy("station", "meas_glo", "run")
        .agg(
            expr("min(hour_no) AS start"),
            expr("count(*) AS n_hours"),
            count_if(flag_failed("meas_glo_flag")).alias("n_flagged"),
        )
    )
    return runs.filter(f"n_hours >= {min_hours:d}").select(
        "station",
        date_of_index(col("start")).alias("first_date"),
        hour_of_index(col("start")).alias("first_hour"),
        "n_hours",
        expr("meas_glo AS value"),
        "n_flagged",
    )


def daily_gain(feed: DataFrame) -> DataFrame:
    """Compute the ``ratio`` of measured to modelled global radiation per station and day, over valid hours."""
    valid_pairs = _valid_reading_pairs(feed, ["glo"]).filter("meas_glo IS NOT NULL")
    return valid_pairs.groupBy(*DAY_KEY).agg(
        expr("sum(meas_glo) / sum(glo_mod) AS ratio")
    )


def find_change_points(
    daily_ratios: DataFrame, group_cols: Sequence[str], min_segment_days: int
) -> DataFrame:
    """Find the change point in each group's daily ``ratio`` by a least-squares fit of two constant segments.

    ``variation`` is the total sum of squares of the series, and ``explained`` is the part the split accounts for.
    """
    window = Window.partitionBy(*group_cols).orderBy("obs_date")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    # Sum deviations from the mean to avoid the catastrophic cancellation of subtracting sums of squares.
    deviation = expr("ratio - level")
    splits = (
        daily_ratios.withColumns(
            {
                "n_days": count("*").over(full_window),
                "level": avg("ratio").over(full_window),
            }
        )
        .withColumns(
            {
                "n_before": count("*").over(preceding_window),
                "excess": F.sum(deviation).over(preceding_window),
                "variation": F.sum(deviation * deviation).over(full_window),
            }
        )
        .filter(
            f"n_before >= {min_segment_days:d} AND n_days - n_before >= {min_segment_days:d}"
        )
        .withColumn(
            "explained",
            expr("excess * excess * n_days / (n_before * (n_days - n_before))"),
        )
        .withColumn("most", F.max("explained").over(full_window))
    )
    return top_n_per_group(
        splits.filter(col("explained") >= col("most") - CHANGE_POINT_TIE_TOLERANCE),
        group_cols,
        ["obs_date"],
    ).selectExpr(
        *group_cols,
        "n_days",
        "obs_date AS shift_date",
        "level + excess / n_before AS ratio_before",
        "level - excess / (n_days - n_before) AS ratio_after",
        "explained",
        "variation",
    )


def detect_gain_shift(feed: DataFrame, min_segment_days: int = 5) -> DataFrame:
    """Find the date of the strongest shift in each sensor's gain relative to the model."""
    return find_change_points(daily_gain(feed), ["station"], min_segment_days).drop(
        "explained", "variation"
    )


def robust_gain(feed: DataFrame, threshold: float = HUBER_THRESHOLD) -> DataFrame:
    """Fit each sensor's gain against the model with Huber loss (``gain``) and squared loss (``plain_gain``).

    With x modelled and y measured, the negative gradient of the Huber loss with respect to the gain g is
    ``sum(x * clip(y - g * x, -threshold, threshold))``. This is a non-increasing piecewise linear function
    ``pull - g * stiffness``, with breakpoints where a reading enters or leaves the quadratic region. Cumulative
    sums over the breakpoints give each segment's coefficients, so the first root is found exactly, without iterating.
    """
    pairs = (
        feed.filter(is_positive("meas_glo") & is_positive("glo_mod"))
        .selectExpr("reading_id", "station", "glo_mod AS x", "meas_glo AS y")
        .distinct()
        .withColumn("c", lit(float(threshold)))
    )
    # Three events per reading: its residual starts clipped, enters the quadratic region, and then leaves it.
    events = pairs.selectExpr(
        "*",
        """stack(3, double('-inf'), c * x, 0D, true,
                    (y - c) / x, x * y - c * x, x * x, false,
                    (y + c) / x, -x * y - c * x, -x * x, false) AS (corner, pull_step, stiffness_step, is_start)""",
    )
    initial_terms = {"n": "1", "cx": "c * x", "xx": "x * x", "xy": "x * y"}
    breakpoints = events.groupBy("station", "corner").agg(
        expr("sum(pull_step) AS pull_step"),
        expr("sum(stiffness_step) AS stiffness_step"),
        *(
            expr(f"sum({term}) FILTER (WHERE is_start) AS {name}")
            for name, term in initial_terms.items()
        ),
    )
    cumulative_cols = {
        "pull": col("pull_step"),
        "stiffness": col("stiffness_step"),
        "full_pull": col("cx"),
    }
    # The tolerance prevents rounding error from skipping the start of an interval where the loss is flat.
    root_reached = (
        "n IS NULL AND pull - corner * stiffness <= 1e-12 * (full_pull + abs(pull))"
    )
    return (
        with_preceding_sums(breakpoints, ["corner"], ["station"], **cumulative_cols)
        .groupBy("station")
        .agg(
            expr("sum(n) AS n_readings"),
            expr(
                f"min_by(least(try_divide(pull, stiffness), corner), corner) FILTER (WHERE {root_reached}) AS gain"
            ),
            expr("sum(xy) / sum(xx) AS plain_gain"),
        )
    )
