"""Commands that discover and download archives."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from sunledger.cli.arguments import (
    Commands,
    add_chunk_size_option,
    add_command,
    print_counts,
    print_report,
)
from sunledger.operators.links import DATA_LINK_PATTERN
from sunledger.plans import download
from sunledger.schemas import INDEX_PAGES
from sunledger.sources.filesystem import Location
from sunledger.sources.landing import read_landed_files
from sunledger.sources.web import HttpClient


def _build_client(args: Namespace) -> HttpClient:
    schemes = (*HttpClient.schemes, *args.allow_scheme)
    return HttpClient(
        pause_seconds=args.pause, connections_per_host=args.connections, schemes=schemes
    )


def _read_pages_and_files(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    pages_df = spark.read.schema(INDEX_PAGES).parquet(args.pages)
    return pages_df, read_landed_files(spark, args.landing, subfolders=True)


def crawl(spark: SparkSession, args: Namespace) -> None:
    """Fetch index pages into a table."""
    download.crawl_index(spark, args.url, args.output, _build_client(args))


def plan_downloads(spark: SparkSession, args: Namespace) -> None:
    """Write the archive links that are pending download, sorted by name."""
    plan_df = download.plan_downloads(
        *_read_pages_and_files(spark, args), args.output, args.link_pattern
    )
    print_counts(plan_df, "status")


def fetch(spark: SparkSession, args: Namespace) -> None:
    """Download the pending links into the landing folder, and write a log of the outcomes."""
    Location(spark, args.landing).make_folder()
    pages_df, landed_df = _read_pages_and_files(spark, args)
    outcomes_df = download.fetch_pending(
        pages_df,
        landed_df,
        args.landing,
        args.output,
        _build_client(args),
        args.link_pattern,
        args.mirror,
    )
    print_counts(outcomes_df, "outcome")


def transfer_report(spark: SparkSession, args: Namespace) -> None:
    """Report link, archive and megabyte totals, and write the failed links sorted by name."""
    report_df = download.report_transfer(
        *_read_pages_and_files(spark, args), args.output, args.link_pattern
    )
    print_report(report_df.first().asDict())


def index_to_store(spark: SparkSession, args: Namespace) -> None:
    """Download the archives linked from an index and ingest all landed archives into chunked SequenceFiles."""
    is_table = args.index.rstrip("/").endswith(".parquet")
    report = download.index_to_store(
        spark,
        spark.read.schema(INDEX_PAGES).parquet(args.index) if is_table else args.index,
        args.landing,
        args.store,
        transport=_build_client(args),
        pattern=args.link_pattern,
        skip_download=args.skip_download,
        chunk_mb=args.chunk_mb or 0,
    )
    print_report(report)


def _add_client_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--pause",
        type=float,
        default=HttpClient.pause_seconds,
        help="seconds after a request",
    )
    parser.add_argument(
        "--connections",
        type=int,
        default=HttpClient.connections_per_host,
        help="per host",
    )
    parser.add_argument(
        "--allow-scheme",
        action="append",
        default=[],
        help="also follow ftp or file URLs",
    )


def register(subparsers: Commands) -> None:
    crawl_parser = add_command(subparsers, crawl, "output")
    crawl_parser.add_argument("url", nargs="+", help="address of an index page")
    _add_client_options(crawl_parser)

    plan_parser, fetch_parser, report_parser = (
        add_command(subparsers, handler, "pages", "landing", "output")
        for handler in (plan_downloads, fetch, transfer_report)
    )
    load_parser = add_command(subparsers, index_to_store, "index", "landing", "store")
    load_parser.add_argument(
        "--skip-download", action="store_true", help="pack only what has landed already"
    )
    add_chunk_size_option(load_parser)
    _add_client_options(load_parser)
    for parser in (plan_parser, fetch_parser, report_parser, load_parser):
        parser.add_argument(
            "--link-pattern",
            default=DATA_LINK_PATTERN,
            help="what a whole link must match",
        )
    fetch_parser.add_argument(
        "--mirror", help="fetch from this base URL instead of the pages' hosts"
    )
    _add_client_options(fetch_parser)
