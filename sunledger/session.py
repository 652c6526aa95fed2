"""SparkSession setup for the CLI. The library itself works with any session."""

import contextlib
from collections.abc import Iterator, Mapping

from pyspark.sql import SparkSession

# Static settings that Spark only reads at startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column takes longer than running a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Multi-step jobs exceed the default cache size of 100 generated classes, which forces recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Applied only when the deployment has not set a value.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each stored row is a whole file of up to 1 MB, so the default batch of 4096 would not fit in task memory.
    "spark.sql.parquet.columnarReaderBatchSize": "32",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, use the one configured by ``spark-submit``."""
    builder = SparkSession.builder.appName("sunledger").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in get_unset_settings(spark, SQL_DEFAULTS).items():
        spark.conf.set(name, value)
    return spark


def get_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the subset of ``settings`` that is not already set on the session."""
    return {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }


@contextlib.contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")
