"""Join raw data, which may be heavily skewed by station, to lookup tables of any size."""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, collect_set, explode, lit, pmod
from pyspark.sql.types import StructType

from sunledger.workspace import checkpoint_to_shared_folder

BROADCAST_LIMIT_BYTES = 64 * 2**20

# Hot keys are split into salt buckets sized to hold at most 1 / PIECES of all rows.
PIECES = 10_000

# Key frequencies are not known in advance for a stream, so every key gets this many salt buckets.
STREAM_SALTS = 32

# Number of salt buckets used when joining a group's aggregates back to its rows.
GROUP_SALTS = 1024

_VARIABLE_SIZES = {
    "string": "octet_length({})",
    "binary": "octet_length({})",
    "array": "8L * size({})",
}


def _byte_size_exprs(schema: StructType, prefix: str = "") -> Iterator[str]:
    for field in schema:
        name = f"{prefix}`{field.name}`"
        type_name = field.dataType.typeName()
        yield "16L"
        if type_name == "struct":
            yield from _byte_size_exprs(field.dataType, f"{name}.")
        elif type_name in _VARIABLE_SIZES:
            yield f"coalesce({_VARIABLE_SIZES[type_name].format(name)}, 0)"


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` to check whether it is small enough to broadcast. Array elements must be numeric."""
    row_bytes = " + ".join(_byte_size_exprs(df.schema))
    return (
        df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]
        <= BROADCAST_LIMIT_BYTES
    )


def _with_salt_counts(df: DataFrame, lookup: DataFrame, key: str) -> list[DataFrame]:
    """Add ``_salts``, the number of salt buckets for each key, to both sides of the join."""
    if df.isStreaming:
        return [side.withColumn("_salts", lit(STREAM_SALTS)) for side in (df, lookup)]
    key_counts = df.groupBy(key).count()
    num_salts = ceil(
        col("count") / key_counts.agg(F.sum("count")).scalar() * PIECES
    ).cast("int")
    # Safe to broadcast: fewer than PIECES keys can need more than one bucket.
    hot_keys = broadcast(
        checkpoint_to_shared_folder(
            key_counts.select(key, num_salts.alias("_salts")).filter("_salts > 1")
        )
    )
    return [
        side.join(hot_keys, key, "left").fillna(1, "_salts") for side in (df, lookup)
    ]


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str, spread_by: Column | str
) -> DataFrame:
    """Join on ``key`` and a salt hashed from ``spread_by``, replicating the lookup rows for each salt."""
    df, lookup = _with_salt_counts(df, lookup, key)
    salted = df.withColumn("_salt", pmod(F.hash(spread_by), "_salts")).drop("_salts")
    replicated = lookup.withColumn(
        "_salt", F.expr("explode(sequence(0, _salts - 1))")
    ).drop("_salts")
    return salted.join(replicated.hint("merge"), [key, "_salt"], how).drop("_salt")


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str, spread_by: Column | str
) -> DataFrame:
    """Join a batch or streaming ``df`` with potentially skewed keys to a lookup table without skew.

    Uses a broadcast join if the lookup is small enough, and a salted join otherwise.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), key, how)
    return salted_join(df, lookup, key, how, spread_by)


def with_group_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    spread_by: str,
    having: str = "true",
    **agg_exprs: Column,
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without shuffling a whole group to one task.

    Aggregates are replicated only for the salts a group uses, so small groups avoid needless replication.
    Rows with a null in ``group_cols``, or whose aggregates fail ``having``, are dropped.
    """
    salted = df.withColumn("_salt", pmod(F.hash(spread_by), lit(GROUP_SALTS)))
    aliased_aggs = (expr.alias(name) for name, expr in agg_exprs.items())
    group_totals = (
        salted.groupBy(*group_cols)
        .agg(collect_set("_salt").alias("_salt"), *aliased_aggs)
        .filter(having)
    )
    # Force a sort-merge join: both sides grow with the input, but its compressed size could trigger a broadcast.
    replicated = group_totals.withColumn("_salt", explode("_salt")).hint("merge")
    return salted.join(replicated, [*group_cols, "_salt"]).drop("_salt")


def aggregate_matching_keys(
    df: DataFrame, keys: DataFrame, agg_func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Aggregate the rows that match ``keys``. ``agg_func`` must aggregate each key independently.

    If the keys can be broadcast, the input is filtered first to skip unneeded rows. Otherwise the aggregated
    result is filtered instead, which avoids shuffling file contents or a hot key's raw rows.
    """
    if fits_broadcast(keys):
        return agg_func(
            df.join(broadcast(keys), keys.columns, "left_semi").selectExpr(*df.columns)
        )
    aggregated = agg_func(df)
    return aggregated.join(keys, keys.columns, "left_semi").selectExpr(
        *aggregated.columns
    )
