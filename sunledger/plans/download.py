"""Jobs that plan, run and report on archive downloads from index pages."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from sunledger.operators import links
from sunledger.plans.ingest import ingest_chunked
from sunledger.sources import chunks
from sunledger.sources.filesystem import Location
from sunledger.sources.landing import scan_landing
from sunledger.sources.tables import write_sorted_list, write_table
from sunledger.sources.web import HttpClient, Transport, fetch_archives, fetch_pages
from sunledger.workspace import checkpoint_to_shared_folder, new_scratch_path

log = logging.getLogger(__name__)


def crawl_index(
    spark: SparkSession, urls: Sequence[str], pages_path: str, client: HttpClient
) -> DataFrame:
    """Fetch index pages into a new table with the ``index_pages`` schema."""
    requests = spark.createDataFrame(
        list(enumerate(urls, start=1)), "page_id bigint, url string"
    )
    return write_table(fetch_pages(requests, client), pages_path)


def plan_downloads(
    pages: DataFrame,
    landed: DataFrame,
    manifest_path: str,
    pattern: str = links.DATA_LINK_PATTERN,
) -> DataFrame:
    """Write a manifest of pending links sorted by name, and return all links with their position and status."""
    link_states = checkpoint_to_shared_folder(links.link_states(pages, landed, pattern))
    if link_states.isEmpty():
        log.warning("no link on the index pages matches %s", pattern)
    write_sorted_list(links.pending_links(link_states), manifest_path, "href")
    return links.sort_manifest(link_states, "href").select(
        "href", "position", "url", "status"
    )


def fetch_pending(
    pages: DataFrame,
    landed: DataFrame,
    landing_folder: str,
    log_path: str,
    transport: Transport,
    pattern: str = links.DATA_LINK_PATTERN,
    mirror: str | None = None,
) -> DataFrame:
    """Download the pending links from their original hosts or a ``mirror``, and log every outcome.

    A failed download leaves no file behind, so the next run retries it.
    """
    spark = pages.sparkSession
    Location(spark, log_path).require_absent()
    landing = Location(spark, landing_folder)
    landing.make_folder()
    pending = links.pending_links(links.link_states(pages, landed, pattern))
    if mirror:
        pending = pending.withColumn(
            "url", concat(lit(f"{mirror.rstrip('/')}/"), "href")
        )
    return write_table(fetch_archives(pending, landing.uri(), transport), log_path)


def report_transfer(
    pages: DataFrame,
    landed: DataFrame,
    failed_path: str,
    pattern: str = links.DATA_LINK_PATTERN,
) -> DataFrame:
    """Write the failed links sorted by name, and return a one-row download report."""
    link_states = checkpoint_to_shared_folder(
        links.link_states(pages, landed, pattern).drop("url")
    )
    write_sorted_list(links.failed_links(link_states), failed_path, "href")
    return links.transfer_report(link_states, landed)


def index_to_store(
    spark: SparkSession,
    index: str | DataFrame,
    landing_folder: str,
    store_path: str,
    *,
    transport: Transport = HttpClient(),
    pattern: str = links.DATA_LINK_PATTERN,
    skip_download: bool = False,
    chunk_mb: float = 0,
    landed_before: DataFrame | None = None,
) -> dict:
    """Download the archives linked from an index and ingest all landed archives into SequenceFile chunks.

    ``index`` is an index page URL or a DataFrame of pages. ``landed_before`` holds previously landed files that
    are not in the landing folder. Failed downloads do not fail the job. An interrupted job is safe to rerun: it
    fetches only the missing archives and rewrites the chunks. A completed store is left unchanged.

    Returns the ``report_transfer`` metrics plus ``failed_links``, the path to the list of failed links.
    """
    scratch_path = new_scratch_path(spark, "download")
    pages = (
        crawl_index(spark, [index], f"{scratch_path}/pages", transport)
        if isinstance(index, str)
        else index
    )
    Location(spark, landing_folder).make_folder()

    def scan_all_landed() -> DataFrame:
        scanned = scan_landing(spark, landing_folder, subfolders=True)
        return scanned if landed_before is None else scanned.unionByName(landed_before)

    is_finished = chunks.is_finished(spark, store_path)
    if not (skip_download or is_finished):
        fetch_pending(
            pages,
            scan_all_landed(),
            landing_folder,
            f"{scratch_path}/log",
            transport,
            pattern,
        )
    landed = scan_all_landed()
    report = (
        report_transfer(pages, landed, f"{scratch_path}/failed", pattern)
        .first()
        .asDict()
    )
    log.info("download: %s", report)
    if is_finished:
        log.warning(
            "the store at %s is already finished and stays as it is", store_path
        )
    else:
        ingest_chunked(landed, store_path, chunk_mb, store_format="sequence")
    return report | {"failed_links": f"{scratch_path}/failed"}
