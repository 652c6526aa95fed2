"""Job stages that are skipped on restart once complete. A marker file commits each stage, so no data is renamed."""

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from sunledger.sources.filesystem import Location

log = logging.getLogger(__name__)


def get_completed_stage_path(spark: SparkSession, folder: str, name: str) -> str | None:
    """Return a stage's output path, or None if no attempt has completed."""
    marker = Location(spark, f"{folder}/{name}/_finished")
    return f"{folder}/{name}/{marker.read().decode()}" if marker.exists() else None


def run_stage(
    spark: SparkSession, folder: str, name: str, write_output: Callable[[str], None]
) -> str:
    """Run a stage in a new attempt folder and record that folder in a marker file. Skip it if the marker exists."""
    if completed_path := get_completed_stage_path(spark, folder, name):
        log.info("stage %s is already finished", name)
        return completed_path
    attempt = f"attempt-{uuid.uuid4().hex}"
    write_output(f"{folder}/{name}/{attempt}")
    Location(spark, f"{folder}/{name}/_finished").publish(attempt)
    return f"{folder}/{name}/{attempt}"
