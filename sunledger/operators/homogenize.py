"""Build gap-free hourly series of global, direct and diffuse radiation, calibrated to the current instruments.

1. Compute each day's gain: the ratio of measured to modelled radiation over its valid hours.
2. Run binary segmentation on the gains to detect change points that are significant relative to the instrument's
   noise. Rescale earlier segments to match the latest one.
3. Impute hours without a valid measurement from the station's model, falling back to its neighbours and then to
   its seasonal normal.

Hourly values are shuffled as daily arrays and exploded into rows only after repartitioning by instrument.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    lag,
    last,
    lit,
    map_from_entries,
    median,
    regr_slope,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from sunledger.functions.dates import HOURS_PER_DAY
from sunledger.functions.geo import distance_weighted_mean
from sunledger.functions.values import flag_passed, null_if_invalid
from sunledger.operators.dealing import get_num_partitions
from sunledger.operators.feed import DAY_KEY, latest_readings, sum_non_null
from sunledger.operators.lookup import skew_safe_join
from sunledger.operators.sensors import COMPONENTS, find_change_points
from sunledger.operators.spatial_index import nearest_stations
from sunledger.workspace import checkpoint_to_shared_folder, stored

# Minimum squared t-statistic for a change point of any magnitude. Segments under three days are treated as faults.
MIN_JUMP_SCORE = 50
MIN_SEGMENT_DAYS = 3

# Reject a day's measurements if its gain deviates from the segment median by more than this fraction.
MAX_GAIN_DEVIATION = 0.15

NEIGHBOURS = 5

# Median absolute difference between two samples of Gaussian noise, in standard deviations.
_MEDIAN_STEP = 0.9539
_ROUNDING_NOISE = 1e-6

_INSTRUMENT_KEY = ["station", "component"]
_INSTRUMENT_DAY_KEY = [*_INSTRUMENT_KEY, "obs_date"]
_INSTRUMENT_HOUR_KEY = [*_INSTRUMENT_DAY_KEY, "obs_hour"]


def _collect_hourly_map(value: Column | str) -> Column:
    """Aggregate a day's values into a map keyed by ``obs_hour``."""
    return map_from_entries(collect_list(struct("obs_hour", value)))


def _sum_overlapping_hours(values_col: str, other_col: str) -> str:
    """Return SQL that sums ``values_col`` over the hours where both arrays are non-null, or null if there are none."""
    return sum_non_null(
        f"zip_with({values_col}, {other_col}, (own, other) -> IF(other IS NULL, NULL, own))"
    )


def _daily_readings_by_component(feed: DataFrame) -> DataFrame:
    """Return the ``modelled`` and ``measured`` hourly arrays and the ``gain`` per station, day and component.

    Uses the latest reading for each hour. Invalid values and measurements that fail quality control become null.
    """
    value_exprs = {}
    for name in COMPONENTS:
        value_exprs[f"{name}_mod"] = null_if_invalid(f"{name}_mod")
        value_exprs[f"meas_{name}"] = when(
            flag_passed(f"meas_{name}_flag"), null_if_invalid(f"meas_{name}")
        )
    stack_args = ", ".join(
        f"'{name}', hours.{name}_mod, hours.meas_{name}" for name in COMPONENTS
    )
    return (
        latest_readings(feed.withColumns(value_exprs), *value_exprs)
        .groupBy(*DAY_KEY)
        .agg(_collect_hourly_map(struct(*value_exprs)).alias("held"))
        .withColumn(
            "hours",
            array(
                *(col("held")[hour_index + 1] for hour_index in range(HOURS_PER_DAY))
            ),
        )
        .selectExpr(
            *DAY_KEY,
            f"stack({len(COMPONENTS)}, {stack_args}) AS (component, modelled, measured)",
        )
        .withColumn(
            "gain",
            expr(
                f"try_divide({_sum_overlapping_hours('measured', 'modelled')}, {_sum_overlapping_hours('modelled', 'measured')})"
            ),
        )
    )


def with_gain_segments(gains: DataFrame) -> DataFrame:
    """Split each instrument's gains at change points, adding ``segment`` (start date) and ``level`` (median gain)."""
    instrument_window = Window.partitionBy(*_INSTRUMENT_KEY)
    date_window = instrument_window.orderBy("obs_date")
    # A rolling median preserves step changes but removes isolated outliers, such as spikes or a covered sensor.
    days = (
        gains.withColumns(
            {
                "around": sort_array(
                    collect_list("gain").over(date_window.rowsBetween(-2, 2))
                ),
                "step": F.abs(col("gain") - lag("gain").over(date_window)),
                "segment": F.min("obs_date").over(date_window),
            }
        )
        .withColumn("ratio", expr("around[int(size(around) div 2)]"))
        .withColumn(
            "noise",
            median("step").over(instrument_window) / _MEDIAN_STEP + _ROUNDING_NOISE,
        )
        .drop("around", "step")
    )
    segment_key = [*_INSTRUMENT_KEY, "segment"]
    while True:
        days = checkpoint_to_shared_folder(days)
        candidates = find_change_points(days, [*segment_key, "noise"], MIN_SEGMENT_DAYS)
        significant = candidates.filter(
            f"explained >= {MIN_JUMP_SCORE} * noise * noise"
        )
        change_points = checkpoint_to_shared_folder(
            significant.select(*segment_key, "shift_date")
        )
        if change_points.isEmpty():
            level = median("gain").over(Window.partitionBy(*segment_key))
            return days.withColumn("level", level).drop("ratio", "noise")
        days = (
            days.join(change_points, segment_key, "left")
            .withColumn(
                "segment", expr("IF(obs_date >= shift_date, shift_date, segment)")
            )
            .drop("shift_date")
        )


def _join_days(df: DataFrame, days: DataFrame) -> DataFrame:
    # Force a sort-merge join: daily arrays compress so well that Spark would otherwise broadcast millions of hours.
    return df.join(days.hint("merge"), _INSTRUMENT_DAY_KEY, "left")


def _impute_model_from_neighbours(
    days: DataFrame, target_days: DataFrame, stations: DataFrame, num_partitions: int
) -> DataFrame:
    """Impute missing modelled hours in ``target_days`` from neighbours, scaling each using the overlapping hours."""
    modelled_days = days.filter("array_max(modelled) IS NOT NULL").select(
        *_INSTRUMENT_DAY_KEY, "modelled"
    )
    pairs = nearest_stations(
        stations.join(
            checkpoint_to_shared_folder(target_days.select("station").distinct()),
            "station",
            "left_semi",
        ),
        stations.join(
            checkpoint_to_shared_folder(modelled_days.select("station").distinct()),
            "station",
            "left_semi",
        ),
        NEIGHBOURS,
    )
    neighbour_days = modelled_days.withColumnsRenamed(
        {"station": "neighbour", "modelled": "theirs"}
    )
    paired_days = skew_safe_join(
        neighbour_days,
        checkpoint_to_shared_folder(pairs),
        "neighbour",
        "inner",
        spread_by="obs_date",
    )
    paired_days = _join_days(
        paired_days, target_days.select(*_INSTRUMENT_DAY_KEY, "modelled")
    ).selectExpr(
        *_INSTRUMENT_DAY_KEY,
        "neighbour",
        "distance_km",
        f"{_sum_overlapping_hours('modelled', 'theirs')} AS own_sum",
        f"{_sum_overlapping_hours('theirs', 'modelled')} AS their_sum",
        "IF(forall(modelled, own -> own IS NOT NULL), NULL, theirs) AS wanted",
    )
    pair_window = Window.partitionBy(*_INSTRUMENT_KEY, "neighbour")
    scale = coalesce(
        try_divide(
            F.sum("own_sum").over(pair_window), F.sum("their_sum").over(pair_window)
        ),
        lit(1.0),
    )
    return (
        paired_days.repartition(num_partitions, *_INSTRUMENT_KEY)
        .withColumn("scale", scale)
        .selectExpr(
            *_INSTRUMENT_DAY_KEY,
            "distance_km",
            "scale",
            "posexplode(wanted) AS (slot, theirs)",
        )
        .filter("theirs IS NOT NULL")
        .selectExpr(
            *_INSTRUMENT_DAY_KEY,
            "slot + 1 AS obs_hour",
            "distance_km",
            "theirs * scale AS scaled",
        )
        .groupBy(*_INSTRUMENT_HOUR_KEY)
        .agg(distance_weighted_mean("scaled").alias("mean"))
        .groupBy(*_INSTRUMENT_DAY_KEY)
        .agg(_collect_hourly_map("mean").alias("from_neighbours"))
    )


def _with_seasonal_normal(estimates: DataFrame) -> DataFrame:
    """Add ``normal``, a least-squares fit of an annual cosine to ``estimate`` per instrument and hour of day."""
    hour_window = Window.partitionBy(*_INSTRUMENT_KEY, "obs_hour")
    with_harmonic = estimates.withColumn(
        "wave", expr("cos(2 * pi() * (dayofyear(obs_date) - 172) / 365.25)")
    )
    observed_harmonic = expr("IF(estimate IS NULL, NULL, wave)")
    # One season cannot be extrapolated to the others, so short series fall back to their mean.
    amplitude = when(
        stddev_pop(observed_harmonic).over(hour_window) > 0.25,
        regr_slope("estimate", "wave").over(hour_window),
    )
    normal = avg("estimate").over(hour_window) + zeroifnull(
        amplitude * (col("wave") - avg(observed_harmonic).over(hour_window))
    )
    return with_harmonic.withColumn("normal", greatest(normal, lit(0.0)))


def homogenize(feed: DataFrame, stations: DataFrame) -> DataFrame:
    """Return one row per station, ``component`` and hour, from the instrument's first valid day to its last.

    ``value`` is in W/m^2 and ``source`` records its origin: measured, model, neighbours or normal.
    Measured hours also include their ``raw_value`` and the correction ``factor`` applied to it.
    """
    days = stored(_daily_readings_by_component(feed))
    num_partitions = get_num_partitions(feed)
    gains = days.filter("station IS NOT NULL AND gain > 0").select(
        *_INSTRUMENT_DAY_KEY, "gain"
    )
    target_days = skew_safe_join(
        days,
        checkpoint_to_shared_folder(gains.select("station").distinct()),
        "station",
        "left_semi",
        "obs_date",
    )
    segments = with_gain_segments(gains)
    instruments = segments.groupBy(*_INSTRUMENT_KEY).agg(
        expr("sequence(min(obs_date), max(obs_date)) AS dates"),
        expr("max_by(level, obs_date) AS present_level"),
    )
    last_level = last("level", ignorenulls=True).over(
        Window.partitionBy(*_INSTRUMENT_KEY).orderBy("obs_date")
    )
    date_spine = instruments.selectExpr(
        *_INSTRUMENT_KEY, "explode(dates) AS obs_date", "present_level"
    )
    calendar = _join_days(_join_days(date_spine, segments.drop("gain")), target_days)
    hours = (
        _join_days(
            calendar,
            _impute_model_from_neighbours(days, target_days, stations, num_partitions),
        )
        .repartition(num_partitions, *_INSTRUMENT_KEY)
        .withColumn("level", last_level)
        .withColumn("obs_hour", expr(f"explode(sequence(1, {HOURS_PER_DAY}))"))
        .withColumns(
            {
                name: try_element_at(name, "obs_hour")
                for name in ("modelled", "measured", "from_neighbours")
            }
        )
    )
    estimates = hours.selectExpr(
        *_INSTRUMENT_HOUR_KEY,
        f"IF(abs(gain / level - 1) > {MAX_GAIN_DEVIATION}, NULL, measured) AS raw_value",
        "IF(raw_value IS NULL, NULL, present_level / level) AS factor",
        "coalesce(raw_value * factor, present_level * coalesce(modelled, from_neighbours)) AS estimate",
        """CASE WHEN raw_value IS NOT NULL THEN 'measured'
                WHEN modelled IS NOT NULL THEN 'model'
                WHEN from_neighbours IS NOT NULL THEN 'neighbours'
                ELSE 'normal' END AS source""",
    )
    return _with_seasonal_normal(estimates).selectExpr(
        *_INSTRUMENT_HOUR_KEY,
        "coalesce(estimate, normal) AS value",
        "source",
        "raw_value",
        "factor",
    )
