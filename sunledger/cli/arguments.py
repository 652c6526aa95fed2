"""Path arguments, options and helpers shared by the CLI commands."""

import argparse
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sunledger.schemas import HOURLY_READINGS, STATIONS
from sunledger.sources.store import STORE_FORMATS

Commands = argparse._SubParsersAction
Handler = Callable[[SparkSession, argparse.Namespace], None]

_PATH_HELP = {
    "pages": "Parquet table of index pages",
    "index": "address of an index page, or a table of index pages if it ends in .parquet",
    "landing": "landing folder, or a table of landed files if it ends in .parquet",
    "store": "keyed store",
    "metadata": "station metadata CSV, or a table of its lines if it ends in .parquet",
    "stations": "Parquet table of typed stations",
    "feed": "Parquet table of hourly readings",
    "inbox": "folder in which the stream's files arrive",
    "table": "folder of the table that the job keeps",
    "folder": "folder that holds the job's outputs",
    "output": "folder to write, which must not exist",
    "data_dir": "folder with the input tables",
}


def add_command(
    subparsers: Commands, handler: Handler, *path_args: str
) -> argparse.ArgumentParser:
    """Add a subcommand with the given path arguments, taking its name and help text from the handler."""
    parser = subparsers.add_parser(
        handler.__name__.replace("_", "-"),
        help=handler.__doc__,
        description=handler.__doc__,
    )
    parser.set_defaults(run=handler)
    for name in path_args:
        parser.add_argument(name, help=_PATH_HELP[name])
    return parser


def add_store_format_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--format",
        choices=STORE_FORMATS,
        default="parquet",
        help="how the store is kept",
    )


def add_chunk_size_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--chunk-mb",
        type=float,
        help="write chunks of this size, at most 1024; 0 is one chunk",
    )


def add_strict_option(parser: argparse.ArgumentParser, error_description: str) -> None:
    parser.add_argument(
        "--strict",
        action="store_true",
        help=f"fail on {error_description} instead of quarantining it",
    )


def read_feed(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return spark.read.schema(HOURLY_READINGS).parquet(args.feed)


def read_stations(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.stations is None:
        raise ValueError("this job needs --stations")
    return spark.read.schema(STATIONS).parquet(args.stations)


def print_counts(df: DataFrame, col_name: str) -> None:
    """Print the row count for each value of a low-cardinality status column."""
    print_report(dict(df.groupBy(col_name).count().collect()))


def print_report(report: dict) -> None:
    """Print a job report as a single line of JSON."""
    print(json.dumps(report))
