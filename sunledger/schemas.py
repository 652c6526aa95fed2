"""Explicit schemas for the input tables and the two CSV formats. Schema inference is never used."""

from collections.abc import Mapping

# The twelve fields of a station metadata line, in file order.
STATION_FIELDS = {
    "station": "bigint",
    "classification": "smallint",
    "solar": "boolean",
    "name": "string",
    "state": "string",
    "latitude": "float",
    "longitude": "float",
    "elevation": "int",
    "timezone": "int",
    "ish_latitude": "float",
    "ish_longitude": "float",
    "ish_elevation": "int",
}

# The fields that follow the date and hour in an hourly observation line, in file order.
MEASURE_FIELDS = {
    "zenith": "double",
    "azimuth": "double",
    "etr": "double",
    "etrn": "double",
    "glo_mod": "double",
    "glo_mod_unc": "double",
    "glo_mod_source": "int",
    "dir_mod": "double",
    "dir_mod_unc": "double",
    "dir_mod_source": "int",
    "dif_mod": "double",
    "dif_mod_unc": "double",
    "dif_mod_source": "int",
    "meas_glo": "double",
    "meas_glo_flag": "int",
    "meas_dir": "double",
    "meas_dir_flag": "int",
    "meas_dif": "double",
    "meas_dif_flag": "int",
    "total_cloud_cover": "int",
    "precip_water": "double",
    "precip_water_flag": "int",
    "aod": "double",
    "aod_flag": "int",
}
OBSERVATION_FIELDS = {"obs_date": "date", "obs_hour": "int", **MEASURE_FIELDS}

# A keyed store record, identified either by file_id or by its source archive and entry number.
RECORD_FIELDS = {
    "file_id": "bigint",
    "archive": "string",
    "entry_no": "int",
    "station": "bigint",
    "year": "int",
    "content": "binary",
    "landed_at": "timestamp",
}


def to_ddl(fields: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())


def field_index(name: str) -> int:
    """Return the zero-based index of the named field in an observation line."""
    return list(OBSERVATION_FIELDS).index(name)


INDEX_PAGES = "page_id bigint, url string, fetched_at timestamp, html string"
LANDED_FILES = (
    "file_name string, size_bytes bigint, modified_at timestamp, content binary"
)
PUBLISHER_RESPONSES = (
    "response_id bigint, url string, status int, content_length bigint, content binary"
)
STATION_FILES = (
    "file_id bigint, station bigint, year int, content binary, stored_at timestamp"
)
METADATA_LINES = "line_no bigint, line string"
STATIONS = to_ddl(STATION_FIELDS)
HOURLY_READINGS = f"reading_id bigint, station bigint, year int, {to_ddl(OBSERVATION_FIELDS)}, received_at timestamp"

INPUT_TABLES = {
    "index_pages": INDEX_PAGES,
    "landed_files": LANDED_FILES,
    "publisher_responses": PUBLISHER_RESPONSES,
    "station_files": STATION_FILES,
    "metadata_lines": METADATA_LINES,
    "stations": STATIONS,
    "hourly_readings": HOURLY_READINGS,
}
