"""Split ordered rows into size-limited chunks without moving all rows to a single partition."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema

from sunledger.operators.lookup import skew_safe_join
from sunledger.operators.ordering import with_preceding_sums
from sunledger.workspace import checkpoint_to_shared_folder

# Approximate number of chunks in a section, which one task processes sequentially.
CHUNKS_PER_SECTION = 256


def assign_chunks(sizes_df: DataFrame, key: str, limit_bytes: int) -> DataFrame:
    """Assign consecutive ``chunk`` ids based on each row's ``n_bytes``, ordered by the unique ``key``.

    A chunk ends with the row that brings it to the limit. Cumulative sizes split the rows into sections processed in
    parallel. A section's remainder forms its own chunk if it is at least half the limit; otherwise it joins the next.
    """
    schema = sizes_df.select(key, lit(None).cast("boolean").alias("closes")).schema

    def mark_chunk_ends(section: pa.Table) -> pa.Table:
        section = section.sort_by("position")
        end_flags = []
        chunk_bytes = 0
        for size in section["n_bytes"].to_pylist():
            end_flags.append(chunk_bytes + size >= limit_bytes)
            chunk_bytes = 0 if end_flags[-1] else chunk_bytes + size
        end_flags[-1] |= 2 * chunk_bytes >= limit_bytes
        return (
            section.select([key])
            .append_column("closes", [end_flags])
            .cast(to_arrow_schema(schema))
        )

    offsets_df = with_preceding_sums(
        sizes_df, [key], start=col("n_bytes"), position=lit(1)
    )
    sections = offsets_df.groupBy(expr(f"start div {limit_bytes * CHUNKS_PER_SECTION}"))
    flags_df = sections.applyInArrow(mark_chunk_ends, schema)
    return with_preceding_sums(
        flags_df, [key], chunk=col("closes").cast("int")
    ).selectExpr(key, "int(chunk) AS chunk")


def repartition_by_chunk(
    df: DataFrame, sizes_df: DataFrame, key: str, limit_bytes: int | None
) -> DataFrame:
    """Add ``chunk``, repartition by it and sort each chunk by ``key``. Without a limit, all rows go to chunk 0.

    ``df`` is shuffled only once, provided the keys are small enough to broadcast.
    """
    if limit_bytes is None:
        chunked_df = df.withColumn("chunk", lit(0))
        n_chunks = 1
    else:
        assignments_df = checkpoint_to_shared_folder(
            assign_chunks(sizes_df, key, limit_bytes)
        )
        chunked_df = skew_safe_join(df, assignments_df, key, "inner", spread_by=key)
        n_chunks = assignments_df.selectExpr("coalesce(max(chunk), 0) + 1").first()[0]
    # Set the partition count explicitly, or Spark would coalesce partitions based on their compressed size.
    n_partitions = min(
        n_chunks,
        max(df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism),
    )
    return chunked_df.repartitionById(
        n_partitions, pmod("chunk", n_partitions)
    ).sortWithinPartitions("chunk", key)
