"""Ingestion reports: per-station progress from publisher to store, and merge previews.

Sources are unioned and aggregated instead of joined, so a skewed station (say, a third of each source) is
partially aggregated before any shuffle.
"""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, regexp_extract

from sunledger.operators.archives import unpack_station_years


def _extract_station_id(col_name: str) -> Column:
    """Extract the station id from the leading digits of a link or archive name."""
    return regexp_extract(col_name, r"\A\d+", 0).try_cast("bigint")


def supply_funnel(
    links: DataFrame, archives: DataFrame, files: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return per-source counts and the furthest ``stage`` reached for every station found in any source.

    The stages are registered, listed (on an index page), landed (as an archive), readable (as an entry of an
    intact archive) and stored. ``links`` must be distinct.
    """
    unpacked = unpack_station_years(archives, with_content=False)
    tagged_sources = [
        stations.selectExpr("station", "'registered' AS seen_as"),
        links.select(_extract_station_id("href"), lit("listed")),
        unpacked.select(
            coalesce("station", _extract_station_id("archive")),
            expr("nvl2(entry_no, 'readable', 'landed')"),
        ),
        files.select("station", lit("stored")),
    ]
    counts = (
        functools.reduce(DataFrame.union, tagged_sources)
        .filter("station IS NOT NULL")
        .groupBy("station")
        .agg(
            expr("bool_or(seen_as = 'registered') AS known"),
            expr("count_if(seen_as = 'listed') AS n_links"),
            expr("count_if(seen_as = 'landed') AS n_archives"),
            expr("count_if(seen_as = 'readable') AS n_entries"),
            expr("count_if(seen_as = 'stored') AS n_files"),
        )
    )
    stage_sql = """CASE WHEN n_files > 0 THEN 'stored'
                    WHEN n_entries > 0 THEN 'readable'
                    WHEN n_archives > 0 THEN 'landed'
                    WHEN n_links > 0 THEN 'listed'
                    ELSE 'registered' END"""
    return counts.withColumn("stage", expr(stage_sql))


def preview_merge(archives: DataFrame, files: DataFrame) -> DataFrame:
    """Dry-run a merge and return a ``verdict`` for each station-year in the intact archives.

    The verdict is new if the key is not in the store, identical if every entry matches a file stored under that
    key byte for byte, and revised otherwise. Checksums are shuffled instead of file contents.
    """
    version_exprs = ["station", "year", "unhex(sha2(content, 256)) AS checksum"]
    incoming = (
        unpack_station_years(archives)
        .filter("entry_no IS NOT NULL")
        .selectExpr(*version_exprs, "false AS stored")
    )
    version_counts = (
        incoming.unionByName(files.selectExpr(*version_exprs, "true AS stored"))
        .groupBy("station", "year", "checksum")
        .agg(
            expr("count_if(NOT stored) AS n_entries"),
            expr("count_if(stored) AS n_files"),
        )
    )
    key_counts = version_counts.groupBy("station", "year").agg(
        expr("sum(IF(n_files > 0, n_entries, 0)) AS n_identical"),
        expr("sum(n_entries) AS n_entries"),
        expr("sum(n_files) AS n_files"),
    )
    verdict_sql = "CASE WHEN n_files = 0 THEN 'new' WHEN n_identical = n_entries THEN 'identical' ELSE 'revised' END"
    return key_counts.filter("n_entries > 0").selectExpr(
        "station",
        "year",
        "n_entries",
        "n_files",
        "n_identical",
        f"{verdict_sql} AS verdict",
    )
