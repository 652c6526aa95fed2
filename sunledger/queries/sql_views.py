"""DuckDB common table expressions shared by the queries' ``*_SQL`` statements."""

from sunledger.operators.stations import CONTIGUOUS_STATES
from sunledger.schemas import STATION_FIELDS


def typed(expr: str, data_type: str) -> str:
    """Return a SQL expression that parses a CSV field as ``data_type``."""
    if data_type == "string":
        return expr
    if data_type == "boolean":
        return f"{expr} = '1'"
    if data_type not in ("float", "double"):
        return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS {data_type}) END"
    pattern = r"[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)[\x00-\x20]*"
    stripped = rf"regexp_replace({expr}, '^[\x00-\x20]+|[dDfF]?[\x00-\x20]*$', '', 'g')"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({stripped} AS {data_type}) END"


def usable(expr: str) -> str:
    """Return a SQL predicate that checks whether ``expr`` is finite and non-negative."""
    return f"(isfinite({expr}) AND {expr} >= 0)"


def positive(expr: str) -> str:
    """Return a SQL predicate that checks whether ``expr`` is finite and positive."""
    return f"(isfinite({expr}) AND {expr} > 0)"


def distance_km(a: str, b: str) -> str:
    """Return a SQL expression for the great-circle distance between two rows with ``lat`` and ``lon``."""
    return f"""2 * 6371 * asin(sqrt(least(1, pow(sin(radians({b}.lat - {a}.lat) / 2), 2)
        + cos(radians({a}.lat)) * cos(radians({b}.lat)) * pow(sin(radians({b}.lon - {a}.lon) / 2), 2))))"""


STATION_COLUMNS = ", ".join(STATION_FIELDS)
IN_CONTIGUOUS_STATES = f"state IN {CONTIGUOUS_STATES}"
IS_ELIGIBLE = f"classification <= 2 AND {IN_CONTIGUOUS_STATES}"
IN_WINTER = "month(obs_date) IN (1, 2, 12)"
SEASON_EXPR = f"""CASE WHEN {IN_WINTER} THEN 'winter' WHEN month(obs_date) <= 5 THEN 'spring'
                  WHEN month(obs_date) <= 8 THEN 'summer' ELSE 'autumn' END"""

# DuckDB decodes invalid bytes as "?", so literal question marks are swapped for a placeholder during decoding.
LINES_CTE = r"""
texts AS (
    SELECT *, regexp_split_to_array(translate(
        decode(replace(content::VARCHAR, '?', '\x01')::BLOB, 'replace'), '?' || chr(1), chr(65533) || '?'
    ), '\r\n|\r|\n') AS parts
    FROM station_files),
lines AS (
    FROM (SELECT file_id, station, year, unnest(parts) AS line, generate_subscripts(parts, 1)::INT AS line_no
          FROM texts)
    WHERE line <> ''),
data_lines AS (FROM lines WHERE NOT starts_with(line, 'YYYY-MM-DD'))"""

PARSED_CTE = rf"""{LINES_CTE},
split_lines AS (
    SELECT *, string_split(rtrim(line, ','), ',') AS fields,
           regexp_extract(line, '^[ \t]*(\d{{1,4}})-(\d{{1,4}})-(\d{{1,4}})(?:\D|$)', ['y', 'm', 'd']) AS ymd
    FROM data_lines),
parsed AS (
    SELECT *, {typed("fields[7]", "double")} AS value,
           (make_date(try_cast(ymd.y AS INT), 1, 1) + to_months(try_cast(ymd.m AS INT) - 1)
               + to_days(try_cast(ymd.d AS INT) - 1))::DATE AS obs_date,
           try_cast(regexp_extract(fields[2], '^(0?[1-9]|1\d|2[0-4]):00$', 1) AS INT) AS obs_hour,
           CASE WHEN len(fields) < 7 THEN 'short'
                WHEN value IS NULL THEN 'bad_number'
                WHEN value > 0 AND NOT isnan(value) AND obs_date IS NULL THEN 'bad_date' END AS fault
    FROM split_lines),
counted AS (FROM parsed WHERE value > 0 AND NOT isnan(value) AND {IN_WINTER}),
totals AS (SELECT year, station, sum(value) AS total, count(*) AS n_readings FROM counted GROUP BY ALL)"""

_STATION_VALUES = ", ".join(
    f"{typed(f'fields[{position}]', data_type)} AS {name}"
    for position, (name, data_type) in enumerate(STATION_FIELDS.items(), start=1)
)

METADATA_CTE = rf"""
metadata_fields AS (
    SELECT line_no, line, len(fields) AS n_fields, {_STATION_VALUES}
    FROM (SELECT *, string_split(rtrim(line, ','), ',') AS fields FROM metadata_lines)),
metadata AS (
    SELECT *, CASE WHEN line = '' THEN 'empty'
                   WHEN starts_with(line, 'USAF') THEN 'header'
                   WHEN regexp_matches(line, '^[\x00-\x20]*(,|$)') THEN 'blank_id'
                   WHEN n_fields < 12 THEN 'short'
                   WHEN {" OR ".join(f"{name} IS NULL" for name in STATION_FIELDS)} THEN 'bad_number'
                   ELSE 'valid' END AS status
    FROM metadata_fields),
edition AS (
    SELECT {STATION_COLUMNS} FROM metadata WHERE status = 'valid'
    QUALIFY line_no = max(line_no) OVER (PARTITION BY station))"""

LATEST_READINGS_CTE = f"""
settled AS (
    SELECT *, obs_date + to_hours(obs_hour - 1) AS hour_start
    FROM hourly_readings WHERE obs_date IS NOT NULL AND obs_hour BETWEEN 1 AND 24
    QUALIFY row_number() OVER (PARTITION BY station, obs_date, obs_hour ORDER BY reading_id DESC) = 1),
present AS (FROM settled WHERE {usable("glo_mod")}),
days AS (
    SELECT station, obs_date, year(obs_date)::INT AS year, month(obs_date)::INT AS month, sum(glo_mod) AS total
    FROM present GROUP BY ALL HAVING count(*) = 24)"""

LOCATED_STATIONS_CTE = """
located AS (
    SELECT *, latitude::DOUBLE AS lat, longitude::DOUBLE AS lon
    FROM stations WHERE isfinite(latitude + longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180)"""
