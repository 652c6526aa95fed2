"""Standalone queries for each pipeline step from stored files to yearly winners, for debugging unexpected results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from sunledger.operators import lines, stations, totals
from sunledger.queries.sql_views import (
    IS_ELIGIBLE,
    LINES_CTE,
    PARSED_CTE,
    STATION_COLUMNS,
)
from sunledger.sources import keyed_text
from sunledger.sources.tables import read_table
from sunledger.workspace import new_scratch_path

_LINE_KEY_COLUMNS = "file_id, station, year, line_no"
_WINNERS_CTE = f"""{PARSED_CTE},
winners AS (
    FROM totals JOIN stations USING (station) WHERE {IS_ELIGIBLE}
    QUALIFY row_number() OVER (PARTITION BY year ORDER BY total DESC, station) = 1)"""


def _read_eligible_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations.eligible_stations(read_table(spark, data_dir, "stations"))


def keep_eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored files that belong to eligible stations."""
    files = read_table(spark, data_dir, "station_files")
    return stations.eligible_files(
        files, _read_eligible_stations(spark, data_dir)
    ).select("file_id", "station", "year")


KEEP_ELIGIBLE_SQL = f"""
SELECT file_id, station, year FROM station_files JOIN stations USING (station) WHERE {IS_ELIGIBLE}"""


def explode_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the stored files into one row per non-empty line."""
    return lines.explode_lines(
        read_table(spark, data_dir, "station_files").drop("stored_at")
    )


EXPLODE_LINES_SQL = f"WITH {LINES_CTE} SELECT {_LINE_KEY_COLUMNS}, line FROM lines"


def filter_data_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out header lines."""
    return lines.filter_data_lines(explode_lines(spark, data_dir))


FILTER_DATA_LINES_SQL = (
    f"WITH {LINES_CTE} SELECT {_LINE_KEY_COLUMNS}, line FROM data_lines"
)


def tag_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data lines in the flat export format."""
    return lines.tag_lines(filter_data_lines(spark, data_dir))


def extract_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract modelled global radiation from each data line, or null if it cannot be parsed."""
    return lines.extract_measure(filter_data_lines(spark, data_dir)).drop("line")


EXTRACT_MEASURE_SQL = f"WITH {PARSED_CTE} SELECT {_LINE_KEY_COLUMNS}, value FROM parsed"


def filter_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data lines with a positive radiation value."""
    return lines.filter_positive(extract_measure(spark, data_dir))


FILTER_POSITIVE_SQL = f"{EXTRACT_MEASURE_SQL} WHERE value > 0 AND NOT isnan(value)"


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observation date of each data line, or null if it cannot be parsed."""
    return lines.parse_dates(filter_data_lines(spark, data_dir)).drop("line")


PARSE_DATES_SQL = f"WITH {PARSED_CTE} SELECT {_LINE_KEY_COLUMNS}, obs_date FROM parsed"


def filter_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positive readings observed in winter months."""
    positive_readings = lines.filter_positive(
        lines.extract_measure(filter_data_lines(spark, data_dir))
    )
    return lines.filter_season(lines.parse_dates(positive_readings)).drop("line")


FILTER_SEASON_SQL = (
    f"WITH {PARSED_CTE} SELECT {_LINE_KEY_COLUMNS}, value, obs_date FROM counted"
)


def file_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the winter total for each file, regardless of station eligibility."""
    return totals.file_totals(filter_season(spark, data_dir))


FILE_TOTALS_SQL = f"""
WITH {PARSED_CTE}
SELECT file_id, year, station, sum(value) AS total, count(*) AS n_readings FROM counted GROUP BY ALL"""


def station_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the per-file totals by year and station."""
    return totals.station_year_totals(file_totals(spark, data_dir))


STATION_YEAR_TOTALS_SQL = f"WITH {PARSED_CTE} FROM totals"


def top_station_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eligible station with the highest winter total for each year."""
    eligible = stations.keep_eligible(
        station_year_totals(spark, data_dir), _read_eligible_stations(spark, data_dir)
    )
    return totals.top_station_by_year(eligible).select(
        "year", "station", "total", "n_readings"
    )


TOP_STATION_BY_YEAR_SQL = (
    f"WITH {_WINNERS_CTE} SELECT year, station, total, n_readings FROM winners"
)


def enrich_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the yearly winners to their station metadata."""
    return totals.enrich_winners(
        top_station_by_year(spark, data_dir), read_table(spark, data_dir, "stations")
    )


ENRICH_WINNERS_SQL = f"WITH {_WINNERS_CTE} SELECT year, {STATION_COLUMNS}, total, n_readings FROM winners"


def format_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the yearly winners for the text export."""
    return totals.format_winners(enrich_winners(spark, data_dir)).select(
        "year", "value"
    )


def partition_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the winners by year and add each row's output file number."""
    partitioned = keyed_text.partition_by_year(top_station_by_year(spark, data_dir))
    return partitioned.withColumn("output_file", spark_partition_id())


PARTITION_BY_YEAR_SQL = (
    f"SELECT *, abs(year % 2) AS output_file FROM ({TOP_STATION_BY_YEAR_SQL})"
)


def write_keyed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the winners to two text files partitioned by year, and read the lines back with their file number."""
    path = new_scratch_path(spark, "winners")
    keyed_text.write_keyed_text(
        keyed_text.partition_by_year(format_winners(spark, data_dir)), path
    )
    return keyed_text.read_keyed_text(spark, path)
