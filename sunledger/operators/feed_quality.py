"""Data quality checks for the live feed: completeness, physical limits and timeliness."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    expr,
    greatest,
    lit,
    shiftright,
    struct,
    when,
    year,
)

from sunledger.functions.dates import hour_index
from sunledger.functions.values import (
    MISSING_MARKER,
    is_positive,
    is_valid_measurement,
    null_if_invalid,
)
from sunledger.operators.feed import DAY_KEY, HOUR_KEY, has_valid_hour

MEASURES = (
    "glo_mod",
    "dir_mod",
    "dif_mod",
    "meas_glo",
    "meas_dir",
    "meas_dif",
    "precip_water",
    "aod",
)

# Maps each rule to (observed column, limit column). The observed value must not exceed the limit.
UPPER_LIMITS = {
    "global_above_etr": ("glo_mod", "etr"),
    "direct_above_etrn": ("dir_mod", "etrn"),
    "diffuse_above_global": ("dif_mod", "glo_mod"),
}

# Maximum difference between global radiation and the sum of its direct and diffuse components, in W/m².
CLOSURE_TOLERANCE = 50

# Readings whose ids differ only in this many low bits form a slice, which is sorted by a single task.
SLICE_BITS = 18


def _profile_measure(name: str) -> Column:
    counts = expr(f"""struct(
            '{name}' AS measure,
            count_if({name} IS NULL) AS n_null,
            count_if(abs({name}) >= double('inf')) AS n_not_finite,
            count_if({name} = {MISSING_MARKER}) AS n_marker,
            count_if({name} < 0 AND {name} NOT IN ({MISSING_MARKER}, double('-inf'))) AS n_negative,
            count_if({name} = 0) AS n_zero)""")
    positive_value = when(is_positive(name), col(name))
    return counts.withField("n_positive", count(positive_value)).withField(
        "max_value", F.max(positive_value)
    )


def profile_completeness(
    feed: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Count null, non-finite, missing-marker, negative, zero and positive values per station, year and measure."""
    # Aggregate before unpivoting to avoid multiplying the feed's row count by the number of measures.
    profiles = array(*map(_profile_measure, measures)).alias("profiles")
    return (
        feed.groupBy("station", "year")
        .agg(profiles)
        .selectExpr("station", "year", "inline(profiles)")
    )


def _violation(
    rule: str,
    is_violated: Column,
    observed: Column,
    expected: Column,
    input_cols: Sequence[str],
) -> Column:
    """Return an array with one violation struct if the rule is violated, otherwise an empty array."""
    for name in input_cols:
        is_violated = is_valid_measurement(name) & is_violated
    violation = struct(
        lit(rule).alias("rule"), observed.alias("observed"), expected.alias("expected")
    )
    return when(is_violated, array(violation)).otherwise(array())


def _closure_violation() -> Column:
    total = col("glo_mod")
    component_sum = expr("dir_mod * cos(radians(zenith)) + dif_mod")
    rounded = F.round(component_sum, 3)
    # Rounding converts through a decimal string, so short-circuit it for readings well within the tolerance.
    is_mismatch = (F.abs(total - component_sum) > CLOSURE_TOLERANCE - 1) & (
        F.abs(total - rounded) > CLOSURE_TOLERANCE
    )
    input_cols = ("zenith", "glo_mod", "dir_mod", "dif_mod")
    return _violation(
        "closure", expr("zenith < 90") & is_mismatch, total, rounded, input_cols
    )


def with_violations(readings_df: DataFrame) -> DataFrame:
    """Add an array of physical ``violations`` to each reading. A rule applies only if all its inputs are valid."""
    limit_violations = (
        _violation(
            rule, expr(f"{value} > {limit}"), col(value), col(limit), (value, limit)
        )
        for rule, (value, limit) in UPPER_LIMITS.items()
    )
    return readings_df.withColumn(
        "violations", concat(*limit_violations, _closure_violation())
    )


def late_arrivals(feed: DataFrame) -> DataFrame:
    """Count, per station, the readings that arrived out of order or repeated an hour.

    Corrections are not deduplicated here, so rows per station are unbounded. Readings are shuffled once, in slices
    of consecutive ids, and only each slice's latest hour is carried forward to later slices.
    """
    valid_df = feed.filter(has_valid_hour())
    slice_key = ["station", "slice"]
    readings_df = valid_df.withColumns(
        {"slice": shiftright("reading_id", SLICE_BITS), "hour_no": hour_index()}
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    prior_slices = (
        Window.partitionBy("station").orderBy("slice").rowsBetween(*preceding_frame)
    )
    prior_rows = (
        Window.partitionBy(*slice_key)
        .orderBy("reading_id")
        .rowsBetween(*preceding_frame)
    )

    slices = readings_df.groupBy(*slice_key)
    prior_max_df = slices.agg(F.max("hour_no").alias("carried")).withColumn(
        "carried", F.max("carried").over(prior_slices)
    )
    lateness_df = (
        slices.agg(expr("collect_set(struct(reading_id, hour_no)) AS readings"))
        .join(prior_max_df, slice_key)
        .selectExpr(*slice_key, "carried", "inline(readings)")
        .withColumn("newest", greatest("carried", F.max("hour_no").over(prior_rows)))
        .selectExpr(
            "station",
            "IF(newest > hour_no, newest - hour_no, NULL) AS late_hours",
            "1 AS reading",
        )
    )
    daily_df = valid_df.groupBy(*DAY_KEY).agg(
        expr("bit_count(bit_or(shiftleft(1, obs_hour))) AS n_hours")
    )
    return (
        lateness_df.unionByName(daily_df.drop("obs_date"), allowMissingColumns=True)
        .groupBy("station")
        .agg(
            expr("count(reading) AS n_readings"),
            expr("count(late_hours) AS n_late"),
            expr("count(reading) - sum(n_hours) AS n_corrections"),
            expr("max(late_hours) AS max_late_hours"),
            expr("avg(late_hours) AS mean_late_hours"),
        )
    )


def correction_impact(feed: DataFrame) -> DataFrame:
    """Compare originally delivered and corrected global radiation per station and calendar year.

    An hour counts as resent if it has multiple reading ids, and as changed if its first and latest values differ,
    treating all invalid values as equal. Totals include only valid values and are null if there are none.
    """
    hourly_df = (
        feed.filter(has_valid_hour())
        .withColumn("glo_mod", null_if_invalid("glo_mod"))
        .groupBy(*HOUR_KEY)
        .agg(
            expr("min(reading_id) < max(reading_id) AS resent"),
            expr("min_by(glo_mod, reading_id) AS first_glo"),
            expr("max_by(glo_mod, reading_id) AS final_glo"),
        )
    )
    return hourly_df.groupBy("station", year("obs_date").alias("year")).agg(
        expr("count(*) AS n_hours"),
        expr("count_if(resent) AS n_resent"),
        expr("count_if(NOT first_glo <=> final_glo) AS n_changed"),
        expr("sum(first_glo) AS first_total"),
        expr("sum(final_glo) AS final_total"),
    )
