"""Jobs that load the station metadata CSV and upsert it into the station registry."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by

from sunledger.errors import DataError
from sunledger.operators.stations import (
    compare_editions,
    dedupe_stations,
    malformed_lines,
    parse_stations,
)
from sunledger.schemas import STATIONS
from sunledger.sources.batch_table import BatchTable
from sunledger.sources.tables import write_table
from sunledger.workspace import checkpoint_to_shared_folder

log = logging.getLogger(__name__)


class Edition:
    """One version of the station metadata CSV, parsed and validated once.

    Lines with a blank id are logged. Malformed lines are skipped, or fail the load if ``strict`` is set.
    """

    def __init__(self, lines: DataFrame, strict: bool = False) -> None:
        self._lines = checkpoint_to_shared_folder(parse_stations(lines))
        self.stations = checkpoint_to_shared_folder(dedupe_stations(self._lines))

        errors_by_status = self._lines.filter(
            "status IN ('blank_id', 'short', 'bad_number')"
        ).groupBy("status")
        summary = errors_by_status.agg(
            F.min("line_no"), min_by("line", "line_no"), F.count("*")
        ).collect()
        for status, line_no, line, count in sorted(summary, key=lambda row: row[1]):
            if strict and status != "blank_id":
                raise DataError(
                    f"metadata line {line_no} is malformed ({status}): {line}"
                )
            log.warning(
                "%d metadata lines skipped as %s, the first being line %d",
                count,
                status,
                line_no,
            )

    def write_quarantine(self, path: str) -> None:
        """Write the malformed lines with their ``line_no`` and rejection reason."""
        malformed_lines(self._lines).write.parquet(path, mode="errorifexists")


def load_stations(lines: DataFrame, path: str, strict: bool = False) -> DataFrame:
    """Write the typed station table, with malformed lines in its ``_quarantine`` subfolder."""
    edition = Edition(lines, strict)
    stations = write_table(edition.stations, path)
    edition.write_quarantine(f"{path}/_quarantine")
    return stations


def registry_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the registry table, which has one row per station found in any metadata edition."""
    return BatchTable(spark, path, STATIONS, key=("station",))


def upsert_registry(
    lines: DataFrame, registry: BatchTable, quarantine_path: str
) -> DataFrame:
    """Upsert a metadata edition into the registry, and return every station with its ``change`` type."""
    edition = Edition(lines)
    edition.write_quarantine(quarantine_path)
    merged = checkpoint_to_shared_folder(
        compare_editions(registry.read(), edition.stations)
    )
    registry.upsert(merged.filter("change IN ('inserted', 'updated')").drop("change"))
    return merged
