"""Queries that rank stations by solar radiation."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.operators import rankings, totals
from sunledger.operators.stations import (
    dedupe_stations,
    eligible_stations,
    parse_stations,
)
from sunledger.plans import exports
from sunledger.queries.sql_views import (
    IN_CONTIGUOUS_STATES,
    IS_ELIGIBLE,
    IN_WINTER,
    METADATA_CTE,
    PARSED_CTE,
    SEASON_EXPR,
    LATEST_READINGS_CTE,
    STATION_COLUMNS,
    typed,
)
from sunledger.sources.keyed_text import read_keyed_text
from sunledger.sources.tables import read_table
from sunledger.workspace import checkpoint_to_shared_folder, new_scratch_path


def _read_station_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_files")


def _read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stations")


def _load_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint_to_shared_folder(
        dedupe_stations(parse_stations(read_table(spark, data_dir, "metadata_lines")))
    )


def best_winter_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each year's top eligible station by January, February and December radiation as text.

    This is the main job, and it runs on the raw files and raw metadata. The value column holds the winner's twelve
    metadata fields and its total, read back from the text output along with the output file number.
    """
    output_path = new_scratch_path(spark, "winners")
    metadata = read_table(spark, data_dir, "metadata_lines")
    winners = exports.best_station_by_year(
        _read_station_files(spark, data_dir), metadata, output_path
    ).winners
    return winners.select("year", "station", "total").join(
        read_keyed_text(spark, output_path), "year"
    )


_WINNERS_CTE = f"""{PARSED_CTE}, {METADATA_CTE},
winners AS (
    FROM totals JOIN edition USING (station) WHERE {IS_ELIGIBLE}
    QUALIFY row_number() OVER (PARTITION BY year ORDER BY total DESC, station) = 1)"""


def _format_float_sql(column: str) -> str:
    """Return SQL that formats a float in its shortest form, using scientific notation from 1e7 up."""
    digits = f"rtrim(replace({column}::VARCHAR, '.', ''), '0')"
    mantissa = f"{digits}[1] || '.' || rpad({digits}[2:], greatest(len({digits}) - 1, 1)::INT, '0')"
    return f"IF({column} < 1e7, {column}::VARCHAR, {mantissa} || 'E' || floor(log10({column}))::INT)"


BEST_WINTER_STATION_SQL = f"""
WITH {_WINNERS_CTE}
SELECT year, station, total,
       IF(station < 1, '?', concat_ws(',', {STATION_COLUMNS}, {_format_float_sql("total")})) AS value,
       abs(year % 2) AS output_file
FROM winners"""


def best_station_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top winter station as a typed row with station metadata, without exporting it."""
    stations = _load_edition(spark, data_dir)
    winners = totals.top_station_by_year(
        totals.winter_totals(_read_station_files(spark, data_dir), stations)
    )
    return totals.enrich_winners(winners, stations)


BEST_STATION_BY_YEAR_SQL = f"WITH {_WINNERS_CTE} SELECT year, {STATION_COLUMNS}, total, n_readings FROM winners"


def quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of data quality counters for input the ranking skipped, to help detect bad deliveries.

    station_ignored counts files from ineligible stations. The two parse error counters count lines in the
    remaining files, across all seasons.
    """
    files = read_table(spark, data_dir, "station_files")
    eligible = eligible_stations(_load_edition(spark, data_dir))
    return totals.quality_counters(
        files, eligible, totals.aggregate_totals_and_errors(files, eligible)
    )


QUALITY_COUNTERS_SQL = f"""
WITH {PARSED_CTE}, {METADATA_CTE},
eligible AS (SELECT station FROM edition WHERE {IS_ELIGIBLE})
SELECT (SELECT count(*) FROM station_files ANTI JOIN eligible USING (station)) AS station_ignored,
       count(*) FILTER (fault = 'bad_date') AS date_parse_error,
       count(*) FILTER (fault = 'bad_number') AS data_parse_error
FROM parsed SEMI JOIN eligible USING (station)"""


def file_winter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's contribution to its station's winter total, for tracing a result to its source files.

    One row per file that belongs to an eligible station and has at least one positive winter reading.
    """
    return totals.winter_totals(
        _read_station_files(spark, data_dir), _read_stations(spark, data_dir), "file_id"
    )


FILE_WINTER_TOTALS_SQL = f"""
WITH {PARSED_CTE}
SELECT file_id, year, station, sum(value) AS total, count(*) AS n_readings
FROM counted JOIN stations USING (station) WHERE {IS_ELIGIBLE} GROUP BY ALL"""


def winter_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all eligible stations by winter total per year, alongside their rank in the previous year.

    Ties share a rank. previous_rank is null if the station has no total for the immediately preceding year.
    """
    return rankings.leaderboard(
        totals.winter_totals(
            _read_station_files(spark, data_dir), _read_stations(spark, data_dir)
        )
    )


WINTER_LEADERBOARD_SQL = f"""
WITH {PARSED_CTE},
ranked AS (
    SELECT year, station, total, n_readings, rank() OVER (PARTITION BY year ORDER BY total DESC) AS rank
    FROM totals JOIN stations USING (station) WHERE {IS_ELIGIBLE})
SELECT this.*, earlier.rank AS previous_rank
FROM ranked this LEFT JOIN ranked earlier ON earlier.station = this.station AND earlier.year = this.year - 1"""


def best_station_by_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top winter station per year for each of six radiation fields, computed in a single pass.

    The fields are global, direct and diffuse radiation, modelled (6, 9, 12) and measured (15, 17, 19).
    """
    return rankings.best_by_measure(
        _read_station_files(spark, data_dir), _read_stations(spark, data_dir)
    )


BEST_STATION_BY_MEASURE_SQL = f"""
WITH {PARSED_CTE},
measures AS (
    SELECT field_index, year, station, {typed("fields[field_index + 1]", "double")} AS measure
    FROM (SELECT *, unnest([6, 9, 12, 15, 17, 19]) AS field_index FROM parsed WHERE {IN_WINTER}))
SELECT field_index, year, station, name, sum(measure) AS total, count(*) AS n_readings
FROM measures JOIN stations USING (station) WHERE {IS_ELIGIBLE} AND measure > 0 AND NOT isnan(measure)
GROUP BY field_index, year, station, name
QUALIFY row_number() OVER (PARTITION BY field_index, year ORDER BY total DESC, station) = 1"""


def best_station_by_state_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two stations and the number of ranked stations per state, year and season.

    The meteorological season is derived from the observation month, while the year comes from the file.
    """
    return rankings.best_by_state_season(
        _read_station_files(spark, data_dir), _read_stations(spark, data_dir)
    )


BEST_STATION_BY_STATE_SEASON_SQL = f"""
WITH {PARSED_CTE},
sums AS (
    SELECT state, year, {SEASON_EXPR} AS season, station AS id, sum(value) AS energy
    FROM parsed JOIN stations USING (station)
    WHERE {IS_ELIGIBLE} AND value > 0 AND NOT isnan(value) AND obs_date IS NOT NULL GROUP BY ALL),
ordered AS (
    SELECT state, year, season, list(id ORDER BY energy DESC, id) AS ids,
           list(energy ORDER BY energy DESC) AS energies
    FROM sums GROUP BY ALL)
SELECT state, year, season, ids[1] AS station, energies[1] AS total,
       ids[2] AS runner_up, energies[2] AS runner_up_total, len(ids) AS n_stations
FROM ordered"""


def winner_by_eligibility_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top station under each eligibility rule, as a sensitivity check on the default rule.

    One row per year, maximum class (1 to 3) and scope (contiguous states or all locations).
    """
    return rankings.winners_by_rule(
        _read_station_files(spark, data_dir), _read_stations(spark, data_dir)
    )


WINNER_BY_ELIGIBILITY_RULE_SQL = f"""
WITH {PARSED_CTE},
rules(max_class, scope) AS (
    VALUES (1, 'contiguous'), (2, 'contiguous'), (3, 'contiguous'), (1, 'all'), (2, 'all'), (3, 'all'))
SELECT max_class, scope, year, station, total, count(*) OVER rule AS n_candidates
FROM totals JOIN stations USING (station)
JOIN rules ON classification <= max_class AND (scope = 'all' OR {IN_CONTIGUOUS_STATES})
WINDOW rule AS (PARTITION BY max_class, scope, year)
QUALIFY row_number() OVER (rule ORDER BY total DESC, station) = 1"""


def best_winter_station_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top winter station from the live feed, where corrections replace earlier values.

    The latest reading per station hour is grouped by its year column. Winners are joined to the station registry.
    """
    feed = read_table(spark, data_dir, "hourly_readings")
    return rankings.best_winter_from_feed(feed, _read_stations(spark, data_dir))


BEST_WINTER_STATION_FROM_FEED_SQL = f"""
WITH {LATEST_READINGS_CTE},
totals AS (
    SELECT year, station, sum(glo_mod) AS total, count(*) AS n_readings
    FROM present WHERE glo_mod > 0 AND {IN_WINTER} GROUP BY ALL)
SELECT year, {STATION_COLUMNS}, total, n_readings FROM totals JOIN stations USING (station) WHERE {IS_ELIGIBLE}
QUALIFY row_number() OVER (PARTITION BY year ORDER BY total DESC, station) = 1"""


def continuous_winter_top_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stations per December-to-February winter, by mean daily total over complete days.

    Using the mean avoids favouring stations that report more days. Each winter is labelled with its January's year.
    """
    feed = read_table(spark, data_dir, "hourly_readings")
    return rankings.top_of_continuous_winters(feed, _read_stations(spark, data_dir))


CONTINUOUS_WINTER_TOP_STATIONS_SQL = f"""
WITH {LATEST_READINGS_CTE},
means AS (
    SELECT year(obs_date + 31)::INT AS winter, station, count(*) AS n_days, avg(total) AS mean_total
    FROM days JOIN stations USING (station) WHERE {IS_ELIGIBLE} AND {IN_WINTER} GROUP BY ALL)
SELECT winter, row_number() OVER (PARTITION BY winter ORDER BY mean_total DESC, station)::INT AS rank,
       station, n_days, mean_total
FROM means QUALIFY rank <= 10"""
