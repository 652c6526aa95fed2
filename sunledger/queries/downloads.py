"""Queries on the index pages and the download status of their links."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.operators import links, supply
from sunledger.operators.archives import is_archive, select_archives
from sunledger.plans import download
from sunledger.sources.tables import read_table
from sunledger.sources.web import RecordedResponses
from sunledger.workspace import new_scratch_path


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "index_pages")


def _read_pages_and_files(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _pages(spark, data_dir), read_table(spark, data_dir, "landed_files")


def plan_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the download plan: every archive link, numbered in name order, with its URL and status.

    The status is pending if the landing directory has no matching file, empty if the file has zero bytes, and landed
    otherwise. Each URL is resolved against the first page containing the link. Pending links are also written to a
    manifest.
    """
    return download.plan_downloads(
        *_read_pages_and_files(spark, data_dir), new_scratch_path(spark, "manifest")
    )


def fetch_pending_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every pending link from its resolved URL, using recorded HTTP responses.

    Returns one row per link with its outcome: the downloaded file size or the failure reason.
    """
    base_dir = new_scratch_path(spark, "download")
    transport = RecordedResponses(read_table(spark, data_dir, "publisher_responses"))
    return download.fetch_pending(
        *_read_pages_and_files(spark, data_dir),
        f"{base_dir}/landing",
        f"{base_dir}/log",
        transport,
    )


def transfer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary showing whether a download is complete.

    A link counts as failed unless it has a matching non-empty file, and only successful links count toward the total
    size. The archive count includes every landed archive, linked or not. Also writes a list of the failed links.
    """
    return download.report_transfer(
        *_read_pages_and_files(spark, data_dir), new_scratch_path(spark, "failed-links")
    )


def link_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all link targets on the index pages to help find archives that the link pattern misses.

    Returns one row per raw target, with its anchors, its pages, when it was first and last seen, and whether it
    matches the pattern.
    """
    return links.link_catalog(_pages(spark, data_dir))


def index_link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the publisher's change log by diffing consecutive fetches of each page.

    Returns one row per fetch and archive link added or removed since the page's previous fetch. Failed fetches are
    skipped so that an outage is not reported as link removals.
    """
    return links.link_changes(_pages(spark, data_dir))


def station_supply_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station's progress from the index pages to the store, to show where its data has stalled.

    Returns one row per station found in the registry, links, archives or stored files. Links and archives are
    matched to stations by ID prefix.
    """
    landed_df, station_files_df, stations_df = (
        read_table(spark, data_dir, name)
        for name in ("landed_files", "station_files", "stations")
    )
    return supply.supply_funnel(
        distinct_links(spark, data_dir),
        select_archives(landed_df),
        station_files_df,
        stations_df,
    )


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the target of every anchor on every index page."""
    return links.extract_links(_pages(spark, data_dir))


def filter_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anchors that point to an archive."""
    return links.filter_links(extract_links(spark, data_dir))


def distinct_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate archive links, keeping the first page on which each appears."""
    return links.distinct_links(filter_links(spark, data_dir))


def pending_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive links that have no file in the landing folder."""
    return links.pending_links(
        links.link_states(*_read_pages_and_files(spark, data_dir))
    )


def sort_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed archives, numbered in file name order."""
    archives_df = read_table(spark, data_dir, "landed_files").filter(is_archive())
    return links.sort_manifest(
        archives_df.select("file_name", "size_bytes"), "file_name"
    )


SORT_MANIFEST_SQL = """
SELECT file_name, size_bytes, row_number() OVER (ORDER BY file_name) AS position
FROM landed_files WHERE regexp_full_match(file_name, '[^/]*[.]tar[.]gz')"""
