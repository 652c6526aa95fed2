"""Queries on the station metadata and the registry."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.operators import stations
from sunledger.plans import registry
from sunledger.queries.sql_views import (
    IN_CONTIGUOUS_STATES,
    METADATA_CTE,
    STATION_COLUMNS,
)
from sunledger.schemas import STATION_FIELDS
from sunledger.sources.tables import read_table
from sunledger.workspace import new_scratch_path


def _read_parsed_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations.parse_stations(read_table(spark, data_dir, "metadata_lines"))


def load_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the metadata CSV into a typed table with one row per station.

    Validates all twelve fields of every line and keeps the last valid line for each station. Malformed lines are
    quarantined and never supersede a valid line.
    """
    lines_df = read_table(spark, data_dir, "metadata_lines")
    return registry.load_stations(lines_df, new_scratch_path(spark, "stations"))


def dedupe_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last valid metadata line for each station, without writing any output."""
    return stations.dedupe_stations(_read_parsed_metadata(spark, data_dir))


LAST_VALID_LINES_SQL = f"WITH {METADATA_CTE} FROM edition"


def station_registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest metadata into a copy of the registry and return each station with its change type for review.

    The change type is inserted, updated, unchanged or absent. Absent stations are retained because historical files
    still reference them.
    """
    base_dir = new_scratch_path(spark, "registry")
    table = registry.registry_table(spark, f"{base_dir}/stations")
    table.replace(read_table(spark, data_dir, "stations"))
    return registry.upsert_registry(
        read_table(spark, data_dir, "metadata_lines"), table, f"{base_dir}/quarantine"
    )


STATION_REGISTRY_UPSERT_SQL = f"""
WITH {METADATA_CTE}
SELECT *, CASE WHEN station NOT IN (SELECT station FROM stations) THEN 'inserted'
               WHEN station IN (SELECT station FROM (FROM edition INTERSECT FROM stations)) THEN 'unchanged'
               ELSE 'updated' END AS change
FROM edition
UNION ALL
SELECT *, 'absent' FROM stations ANTI JOIN edition USING (station)"""


def metadata_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load status of each metadata CSV line to help correct the source file.

    The status is empty, header, blank_id, short, bad_number, superseded or loaded. Loaded lines also show whether
    the station is eligible for ranking or excluded by class or state.
    """
    return stations.audit_lines(_read_parsed_metadata(spark, data_dir))


METADATA_LINE_AUDIT_SQL = f"""
WITH {METADATA_CTE},
ranked AS (
    SELECT *, status = 'valid' AND line_no = max(line_no) OVER (PARTITION BY status, station) AS loaded
    FROM metadata)
SELECT line_no,
       CASE WHEN loaded THEN 'loaded' ELSE replace(status, 'valid', 'superseded') END AS status,
       CASE WHEN ranked.status = 'valid' THEN station END AS station,
       CASE WHEN NOT loaded THEN NULL WHEN classification > 2 THEN 'class'
            WHEN {IN_CONTIGUOUS_STATES} THEN 'eligible' ELSE 'state' END AS eligibility
FROM ranked"""


def type_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every valid metadata line, including superseded lines, into twelve typed fields."""
    return (
        _read_parsed_metadata(spark, data_dir)
        .filter("status = 'valid'")
        .select("line_no", *STATION_FIELDS)
    )


TYPE_STATIONS_SQL = f"WITH {METADATA_CTE} SELECT line_no, {STATION_COLUMNS} FROM metadata WHERE status = 'valid'"


def filter_station_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registered stations whose data quality class is eligible for ranking."""
    return stations.filter_station_class(read_table(spark, data_dir, "stations"))


FILTER_STATION_CLASS_SQL = "FROM stations WHERE classification <= 2"


def filter_station_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registered stations in the contiguous United States."""
    return stations.filter_station_states(read_table(spark, data_dir, "stations"))


FILTER_STATION_STATES_SQL = f"FROM stations WHERE {IN_CONTIGUOUS_STATES}"
