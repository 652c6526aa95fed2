"""Jobs that read the keyed store and publish text or typed tables from it."""

import logging
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, expr

from sunledger.errors import DataError
from sunledger.functions.dates import WINTER_MONTHS
from sunledger.functions.records import record_id
from sunledger.operators import totals
from sunledger.operators.chunking import repartition_by_chunk
from sunledger.operators.lines import (
    DEFAULT_MEASURE,
    data_lines,
    line_source_columns,
    tag_lines,
    parse_observations,
)
from sunledger.operators.stations import CONTIGUOUS_STATES, MAX_CLASS, eligible_stations
from sunledger.plans.registry import Edition
from sunledger.schemas import OBSERVATION_FIELDS
from sunledger.sources import chunks
from sunledger.sources.filesystem import Location
from sunledger.sources.keyed_text import partition_by_year, write_keyed_text
from sunledger.sources.tables import write_table
from sunledger.workspace import checkpoint_to_shared_folder

log = logging.getLogger(__name__)

DEFAULT_OUTPUT_FILES = 2


class BestStations(NamedTuple):
    """The yearly ``winners`` and the ``counters`` for ignored files and date and number parse errors."""

    winners: DataFrame
    counters: dict[str, int]


class TypedLoad(NamedTuple):
    """The typed ``readings`` and ``quarantined`` lines written by ``load_typed_readings``."""

    readings: DataFrame
    quarantined: DataFrame


def flatten_by_year(files: DataFrame, output: str) -> None:
    """Write every data line as ``year<TAB>station,line``, without grouping or sorting."""
    write_keyed_text(tag_lines(data_lines(files)), output)


def best_station_by_year(
    files: DataFrame,
    metadata_lines: DataFrame,
    output: str,
    *,
    output_files: int = DEFAULT_OUTPUT_FILES,
    index: int = DEFAULT_MEASURE,
    months: Collection[int] = WINTER_MONTHS,
    max_class: int = MAX_CLASS,
    states: Collection[str] = CONTIGUOUS_STATES,
    strict: bool = False,
) -> BestStations:
    """For each year, write the station with the highest total of field ``index`` over ``months`` as keyed text.

    Only stations in ``states`` with a class up to ``max_class`` are eligible. Malformed metadata lines are written
    under ``_quarantine`` in the output, or fail the job if ``strict`` is set.
    """
    Location(files.sparkSession, output).require_absent()
    edition = Edition(metadata_lines, strict)
    eligible = eligible_stations(edition.stations, max_class, states)
    station_stats = checkpoint_to_shared_folder(
        totals.aggregate_totals_and_errors(files, eligible, index, months)
    )

    top_stations = totals.top_station_by_year(
        station_stats.filter("total IS NOT NULL").select("year", "station", "total")
    )
    winners = checkpoint_to_shared_folder(
        totals.format_winners(totals.enrich_winners(top_stations, edition.stations))
    )
    write_keyed_text(partition_by_year(winners, output_files), output)
    edition.write_quarantine(f"{output}/_quarantine")

    counters = totals.quality_counters(files, eligible, station_stats).first().asDict()
    log.info("best station by year: %s", counters)
    return BestStations(winners, counters)


def export_chunks(
    files: DataFrame, path: str, chunk_mb: float, store_format: str = "parquet"
) -> None:
    """Copy stored records, oldest first, into chunks of about ``chunk_mb`` MB each before compression."""
    spark = files.sparkSession
    chunks.init_chunk_store(spark, path)
    records = files.withColumn("record", record_id(files))
    sizes = records.groupBy("record").agg(
        expr("coalesce(sum(octet_length(content)), 0) AS n_bytes")
    )
    chunked = repartition_by_chunk(
        records,
        checkpoint_to_shared_folder(sizes),
        "record",
        chunks.chunk_limit_bytes(chunk_mb),
    )
    n_chunks = chunks.write_chunks(
        chunked.withColumn("unit", col("chunk")), path, store_format
    )
    chunks.finish_chunks(spark, path, store_format, n_chunks)


def load_typed_readings(files: DataFrame, path: str) -> TypedLoad:
    """Parse all 26 fields of every data line, in one pass, into a table partitioned by year.

    Lines with a valid date go to ``outcome=loaded``; the rest go to ``outcome=quarantined`` with their raw text.
    Raises ``DataError`` if the total row count written differs from the number of input data lines.
    """
    lineage_cols = line_source_columns(files)
    input_metrics = Observation()
    lines = (
        data_lines(files)
        .select(*lineage_cols, "line")
        .observe(input_metrics, expr("count(*) AS n_lines"))
    )
    parsed = parse_observations(lines).withColumns(
        {
            "outcome": expr("IF(obs_date IS NULL, 'quarantined', 'loaded')"),
            "line": expr("IF(obs_date IS NULL, line, NULL)"),
        }
    )
    written = write_table(parsed, path, "outcome", "year")
    n_written = written.count()
    n_lines = input_metrics.get["n_lines"]
    if n_written != n_lines:
        raise DataError(
            f"{n_written} lines were loaded or quarantined, but the files hold {n_lines}"
        )
    return TypedLoad(
        written.filter("outcome = 'loaded'").select(*lineage_cols, *OBSERVATION_FIELDS),
        written.filter("outcome = 'quarantined'").select(*lineage_cols, "line"),
    )
