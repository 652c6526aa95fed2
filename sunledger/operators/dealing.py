"""Repartition DataFrames based on row count.

Spark sizes partitions by compressed bytes. A reading is about ten bytes compressed, but hundreds in a hash table or sort.
"""

import math

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def get_num_partitions(df: DataFrame, n_rows: int | None = None) -> int:
    """Return the target partition count, at least one per core. Counts ``df`` unless ``n_rows`` is given."""
    if n_rows is None:
        n_rows = df.count()
    return max(
        math.ceil(n_rows / ROWS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def repartition_by_key(
    df: DataFrame, *key: str, n_rows: int | None = None
) -> DataFrame:
    """Repartition by ``key`` into bounded partitions. Grouping by the key or a superset needs no further shuffle."""
    return df.repartition(get_num_partitions(df, n_rows), *key)
