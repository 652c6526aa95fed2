"""Queries that export, convert and audit the keyed store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from sunledger.operators import lines, stations, store_audit
from sunledger.plans import exports, ingest
from sunledger.queries.sql_views import (
    IN_CONTIGUOUS_STATES,
    IN_WINTER,
    LINES_CTE,
    PARSED_CTE,
    LATEST_READINGS_CTE,
    typed,
    usable,
)
from sunledger.schemas import MEASURE_FIELDS
from sunledger.sources import store
from sunledger.sources.chunks import read_chunks
from sunledger.sources.keyed_text import read_keyed_text
from sunledger.sources.sequence_files import read_sequence_files, write_sequence_files
from sunledger.sources.tables import read_table, table_path, write_table
from sunledger.workspace import new_scratch_path


def _read_station_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_files")


def _select_fingerprints(records: DataFrame) -> DataFrame:
    return records.select("station", "year", *store_audit.fingerprint())


def flatten_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store as plain text for downstream scripts and return the written lines.

    Every data line, including malformed ones, is written as the file's year, a tab, the station id, a comma and
    the original line. No sort or shuffle is performed.
    """
    output_path = new_scratch_path(spark, "flat")
    exports.flatten_by_year(_read_station_files(spark, data_dir), output_path)
    return read_keyed_text(spark, output_path).select("year", "value")


TAGGED_LINES_SQL = (
    f"WITH {LINES_CTE} SELECT year, station || ',' || line AS value FROM data_lines"
)


def typed_readings_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the store into a typed Parquet table partitioned by year, so analysts do not have to parse CSV.

    One row per data line with a parseable date; other lines are quarantined. Missing or malformed fields become
    null, while sentinel values such as -9900 are preserved.
    """
    return exports.load_typed_readings(
        _read_station_files(spark, data_dir), new_scratch_path(spark, "typed")
    ).readings


_MEASURE_VALUES = ", ".join(
    f"{typed(f'fields[{position}]', data_type)} AS {name}"
    for position, (name, data_type) in enumerate(MEASURE_FIELDS.items(), start=3)
)
TYPED_READINGS_LOAD_SQL = f"""
WITH {PARSED_CTE}
SELECT file_id, line_no, station, year, obs_date, obs_hour, {_MEASURE_VALUES}
FROM parsed WHERE obs_date IS NOT NULL"""


def sequence_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store as SequenceFiles for plain Hadoop jobs, then read it back.

    One row per record read back, with its size and checksum. Null content is read back as empty bytes.
    """
    path = new_scratch_path(spark, "sequence")
    write_sequence_files(_read_station_files(spark, data_dir), path)
    return _select_fingerprints(read_sequence_files(spark, path))


SEQUENCE_FILE_EXPORT_SQL = """
SELECT station, year, octet_length(bytes) AS n_bytes, sha256(bytes) AS sha256
FROM (SELECT *, coalesce(content, ''::BLOB) AS bytes FROM station_files)"""


def read_station_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and checksum of every stored record."""
    return _select_fingerprints(
        store.read_station_years(spark, table_path(data_dir, "station_files"))
    )


def write_station_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the stored files into a new keyed store, and list the records that are read back."""
    path = new_scratch_path(spark, "store")
    store.KeyedStore(spark, path).add_files(_read_station_files(spark, data_dir))
    return _select_fingerprints(store.read_station_years(spark, path))


RECORD_FINGERPRINTS_SQL = """
SELECT station, year, octet_length(content) AS n_bytes, sha256(content) AS sha256 FROM station_files"""


def write_chunked(
    spark: SparkSession, data_dir: str, chunk_mb: float = 0.5
) -> DataFrame:
    """Copy the stored files, oldest first, into numbered chunks, and list the records with their chunk number."""
    path = new_scratch_path(spark, "chunks")
    exports.export_chunks(_read_station_files(spark, data_dir), path, chunk_mb)
    return read_chunks(spark, path).select(
        "chunk", "file_id", "station", "year", *store_audit.fingerprint()
    )


def pack_feed_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the deduplicated feed into a copy of the store, so jobs that read the store can include recent years.

    Feed readings overwrite stored lines for the same hour; all other lines are preserved. Returns one row per
    record in the resulting store, with its size and checksum.
    """
    target_store = store.KeyedStore(spark, new_scratch_path(spark, "store"))
    target_store.add_files(_read_station_files(spark, data_dir))
    ingest.store_feed(read_table(spark, data_dir, "hourly_readings"), target_store)
    from_feed = expr("landed_at IS NOT NULL AS from_feed")
    return target_store.records().select(
        "file_id", "station", "year", from_feed, *store_audit.fingerprint()
    )


def consolidate_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge partial and redelivered files into one time-ordered file per station and year, deduplicated by hour.

    One row per station and year with the source file count, the kept, superseded and quarantined line counts, and
    the merged file's checksum, which is null if no lines were kept.
    """
    return ingest.consolidate_store(
        _read_station_files(spark, data_dir), new_scratch_path(spark, "store")
    )


CONSOLIDATE_STORE_SQL = f"""
WITH {PARSED_CTE},
fates AS (
    SELECT *, CASE WHEN obs_date IS NULL OR obs_hour IS NULL THEN 'quarantined'
                   WHEN row_number() OVER (PARTITION BY station, year, obs_date, obs_hour
                                           ORDER BY file_id DESC, line_no DESC) = 1 THEN 'kept'
                   ELSE 'superseded' END AS fate
    FROM parsed)
SELECT station, year, count(DISTINCT file_id) AS n_files, count(*) FILTER (fate = 'kept') AS n_kept,
       count(*) FILTER (fate = 'superseded') AS n_superseded, count(*) FILTER (fate = 'quarantined') AS n_quarantined,
       sha256(string_agg(line || chr(10), '' ORDER BY obs_date, obs_hour) FILTER (fate = 'kept')) AS sha256
FROM station_files LEFT JOIN fates USING (file_id, station, year) GROUP BY ALL"""


def ignored_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files counted by the ranking's station_ignored counter, with the reason each was excluded.

    The reason is ``unknown`` if the station is not in the registry, otherwise the first eligibility rule it fails
    (``class``, then ``state``). File content is not read.
    """
    return stations.ignored_files(
        _read_station_files(spark, data_dir), read_table(spark, data_dir, "stations")
    )


IGNORED_FILES_SQL = f"""
SELECT file_id, f.station, year,
       CASE WHEN s.station IS NULL THEN 'unknown'
            WHEN classification IS NULL OR classification > 2 THEN 'class'
            WHEN state IS NULL OR NOT {IN_CONTIGUOUS_STATES} THEN 'state' END AS reason
FROM station_files f LEFT JOIN stations s ON f.station = s.station
WHERE reason IS NOT NULL"""


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write malformed observation lines to a table so they can be traced to their source file and fixed.

    The reason is short, bad_number or bad_date. All stations and seasons are included.
    """
    rejected = lines.rejected_lines(_read_station_files(spark, data_dir))
    return write_table(rejected, new_scratch_path(spark, "rejected"))


REJECTED_LINES_SQL = f"""
WITH {PARSED_CTE}
SELECT file_id, line_no, station, year, fault AS reason, line FROM parsed WHERE fault IS NOT NULL"""


def repeated_station_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare winter totals over all files with the latest file's total, to measure the impact of redeliveries.

    One row per station and year with multiple files, including the number of distinct content versions.
    """
    return store_audit.repeated_station_years(_read_station_files(spark, data_dir))


REPEATED_STATION_YEARS_SQL = f"""
WITH {PARSED_CTE},
per_file AS (SELECT file_id, sum(value) AS total FROM counted GROUP BY ALL)
SELECT station, year, count(*) AS n_files, count(DISTINCT content) AS n_versions,
       max(file_id) AS newest_file_id, sum(coalesce(total, 0)) AS total_all,
       arg_max(coalesce(total, 0), file_id) AS total_newest
FROM station_files LEFT JOIN per_file USING (file_id)
GROUP BY ALL HAVING count(*) > 1"""


def station_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the store's completeness, since a station cannot rank first in a year with no winter data.

    One row per station and stored year, including combinations with no files. Counts distinct days, distinct winter
    days and lines dated outside their file's year.
    """
    return store_audit.coverage(
        _read_station_files(spark, data_dir), read_table(spark, data_dir, "stations")
    )


STATION_YEAR_COVERAGE_SQL = f"""
WITH {PARSED_CTE},
grid AS (
    SELECT station, unnest((SELECT list(DISTINCT year) FROM station_files)) AS year
    FROM (SELECT station FROM stations UNION SELECT station FROM station_files)),
stored AS (SELECT station, year, count(*) AS n FROM station_files GROUP BY ALL)
SELECT station, year, station IN (SELECT station FROM stations) AS known, coalesce(any_value(n), 0) AS n_files,
       count(DISTINCT obs_date) FILTER (year(obs_date) = year) AS n_days,
       count(DISTINCT obs_date) FILTER (year(obs_date) = year AND {IN_WINTER}) AS n_winter_days,
       n_winter_days / (62 + day(last_day(make_date(year, 2, 1)))) AS winter_share,
       count(*) FILTER (year(obs_date) <> year) AS n_misfiled
FROM grid LEFT JOIN stored USING (station, year) LEFT JOIN parsed USING (station, year)
GROUP BY station, year"""


def store_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile global radiation between the archived files and the live feed.

    Each source is deduplicated to its latest value per station hour. Hours are then counted per station and calendar
    year as equal, different or present in only one source. Two unusable values are treated as equal.
    """
    feed = read_table(spark, data_dir, "hourly_readings")
    return store_audit.reconcile(_read_station_files(spark, data_dir), feed)


STORE_FEED_RECONCILIATION_SQL = f"""
WITH {PARSED_CTE}, {LATEST_READINGS_CTE},
stored AS (
    SELECT station, obs_date, obs_hour, CASE WHEN {usable("value")} THEN value ELSE -1 END AS in_store
    FROM parsed WHERE obs_date IS NOT NULL AND obs_hour IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station, obs_date, obs_hour ORDER BY file_id DESC, line_no DESC) = 1),
sent AS (
    SELECT station, obs_date, obs_hour, CASE WHEN {usable("glo_mod")} THEN glo_mod ELSE -1 END AS in_feed
    FROM settled)
SELECT station, year(obs_date)::INT AS year,
       count(*) FILTER (in_store = in_feed) AS n_equal, count(*) FILTER (in_store <> in_feed) AS n_different,
       count(*) FILTER (in_feed IS NULL) AS n_store_only, count(*) FILTER (in_store IS NULL) AS n_feed_only
FROM stored FULL JOIN sent USING (station, obs_date, obs_hour) GROUP BY ALL"""
