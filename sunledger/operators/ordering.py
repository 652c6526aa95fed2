"""Ranking and running aggregates that scale to groups of any size.

A window function processes a whole group in one task. The running aggregates here instead split the rows into range
partitions of similar size, apply the window within each one, and carry one row of totals between partitions.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    lag,
    lit,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from sunledger.workspace import checkpoint_to_shared_folder

Order = Sequence[Column | str]

_SLICE = "_slice"


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, top_n: int = 1
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, with a 1-based ``rank``.

    Spark applies the limit in every task before the shuffle, so large groups do not cause skew.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(f"rank <= {top_n}")


def _with_preceding_aggregate(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    values: Mapping[str, Column],
    agg_func: Callable[[Column | str], Column],
    combine_func: Callable[[Column, Column], Column],
) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to ensure both branches below see the same partitioning.
    partitioned = checkpoint_to_shared_folder(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            _SLICE, spark_partition_id()
        )
    )
    preceding_frame = (Window.unboundedPreceding, -1)

    # This window only processes one row for each partition that a group spans.
    group_window = Window.partitionBy(*group_cols or [col(_SLICE).isNull()]).orderBy(
        _SLICE
    )
    prefix_aggregates = (
        partitioned.groupBy(*group_cols, _SLICE)
        .agg(*(agg_func(value).alias(name) for name, value in values.items()))
        .select(
            *group_cols,
            _SLICE,
            lag(_SLICE).over(group_window).alias("_continues"),
            *(
                agg_func(name)
                .over(group_window.rowsBetween(*preceding_frame))
                .alias(f"_into_{name}")
                for name in values
            ),
        )
        .filter("_continues IS NOT NULL")
    )

    # Only a partition's first group can start in an earlier partition, so the broadcast has fewer rows than partitions.
    joined = partitioned.join(
        broadcast(prefix_aggregates), [*group_cols, _SLICE], "left"
    )
    local_window = (
        Window.partitionBy(*group_cols, _SLICE)
        .orderBy(*order_by)
        .rowsBetween(*preceding_frame)
    )
    result_cols = (
        combine_func(col(f"_into_{name}"), agg_func(value).over(local_window)).alias(
            name
        )
        for name, value in values.items()
    )
    return joined.select(*df.columns, *result_cols)


def with_preceding_sums(
    df: DataFrame, order_by: Order, group_cols: Sequence[str] = (), **values: Column
) -> DataFrame:
    """Add the sum of each value over the group's preceding rows, or 0 for the first row.

    ``order_by`` must be unique within a group, and ``group_cols`` must not contain nulls.
    """
    return _with_preceding_aggregate(
        df,
        group_cols,
        order_by,
        values,
        F.sum,
        lambda a, b: zeroifnull(a) + zeroifnull(b),
    )


def with_preceding_max(
    df: DataFrame, order_by: Order, group_cols: Sequence[str] = (), **values: Column
) -> DataFrame:
    """Add the maximum of each value over the group's preceding rows, or null for the first row."""
    return _with_preceding_aggregate(df, group_cols, order_by, values, F.max, greatest)


def with_row_number(
    df: DataFrame,
    order_by: Order,
    group_cols: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add a 1-based row number within each group, as a bigint."""
    return with_preceding_sums(df, order_by, group_cols, **{name: lit(1)}).withColumn(
        name, col(name) + 1
    )
