"""Commands that ingest into and export from the keyed store."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from sunledger.cli.arguments import (
    Commands,
    add_chunk_size_option,
    add_command,
    add_store_format_option,
    add_strict_option,
    print_counts,
    print_report,
    read_feed,
)
from sunledger.functions.dates import WINTER_MONTHS
from sunledger.operators.lines import DEFAULT_MEASURE, rejected_lines
from sunledger.operators.stations import CONTIGUOUS_STATES, MAX_CLASS
from sunledger.plans import chain, exports, stages
from sunledger.plans import ingest as ingest_jobs
from sunledger.sources.filesystem import Location
from sunledger.sources.landing import read_landed_files
from sunledger.sources.metadata_csv import read_metadata_lines
from sunledger.sources.sequence_files import write_sequence_files
from sunledger.sources.store import KeyedStore, read_station_years
from sunledger.sources.tables import write_table


def _read_records(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_station_years(spark, args.store, args.format)


def check_landing(spark: SparkSession, args: Namespace) -> None:
    """Write a list of the empty and corrupt archives to download again."""
    status_df = ingest_jobs.check_landing(
        read_landed_files(spark, args.landing), args.output
    )
    print_counts(status_df, "status")


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest the station-year files from all new archives into the keyed store."""
    landed_df = read_landed_files(spark, args.landing)
    if args.chunk_mb is None and args.format == "parquet":
        store = KeyedStore(spark, args.store)
        ingest_jobs.ingest(landed_df, store, args.strict)
        print_counts(store.receipts(), "status")
    else:
        ingest_jobs.ingest_chunked(
            landed_df, args.store, args.chunk_mb or 0, args.strict, args.format
        )


def upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert archives, so a redelivered station-year replaces the stored one instead of being appended."""
    ingest_jobs.upsert_archives(
        read_landed_files(spark, args.landing), KeyedStore(spark, args.store)
    )


def store_feed(spark: SparkSession, args: Namespace) -> None:
    """Upsert the live feed into the keyed store, replacing matching hours and keeping all others."""
    ingest_jobs.store_feed(read_feed(spark, args), KeyedStore(spark, args.store))


def consolidate(spark: SparkSession, args: Namespace) -> None:
    """Write a new store with one time-ordered file per station and year, deduplicated by hour."""
    report_df = ingest_jobs.consolidate_store(_read_records(spark, args), args.output)
    sum_exprs = (
        f"coalesce(sum({name}), 0) AS {name}"
        for name in report_df.columns
        if name.startswith("n_")
    )
    print_report(report_df.selectExpr(*sum_exprs).first().asDict())


def flatten(spark: SparkSession, args: Namespace) -> None:
    """Flatten the store into text lines containing the year, a tab, the station and the observation line."""
    exports.flatten_by_year(_read_records(spark, args), args.output)


def best_station(spark: SparkSession, args: Namespace) -> None:
    """Write the eligible station with the highest winter radiation for each year."""
    result = exports.best_station_by_year(
        _read_records(spark, args),
        read_metadata_lines(spark, args.metadata),
        args.output,
        output_files=args.output_files,
        index=args.measure_field,
        months=args.months,
        max_class=args.max_class,
        states=args.states,
        strict=args.strict,
    )
    print_report(result.counters)


def run_all(spark: SparkSession, args: Namespace) -> None:
    """Ingest, flatten and rank, then print the three output paths. A restart skips completed stages."""
    metadata_df = read_metadata_lines(spark, args.metadata)
    chain.run_winners_pipeline(
        read_landed_files(spark, args.landing), metadata_df, args.folder
    )
    print_report(
        {
            name: stages.get_completed_stage_path(spark, args.folder, name)
            for name in chain.STAGES
        }
    )


def load_typed(spark: SparkSession, args: Namespace) -> None:
    """Parse the store into a Parquet table of readings, partitioned by year."""
    exports.load_typed_readings(_read_records(spark, args), args.output)


def quarantine_lines(spark: SparkSession, args: Namespace) -> None:
    """Write unparseable observation lines with their source location and rejection reason."""
    print_counts(
        write_table(rejected_lines(_read_records(spark, args)), args.output), "reason"
    )


def export_sequence(spark: SparkSession, args: Namespace) -> None:
    """Export the keyed store as block-compressed SequenceFiles."""
    if args.chunk_mb is None:
        Location(spark, args.output).require_absent()
        write_sequence_files(_read_records(spark, args), args.output)
    else:
        exports.export_chunks(
            _read_records(spark, args), args.output, args.chunk_mb, "sequence"
        )


def register(subparsers: Commands) -> None:
    add_command(subparsers, check_landing, "landing", "output")
    ingest_parser = add_command(subparsers, ingest, "landing", "store")
    add_chunk_size_option(ingest_parser)
    add_store_format_option(ingest_parser)
    add_strict_option(ingest_parser, "a corrupt archive")
    add_command(subparsers, upsert, "landing", "store")
    add_command(subparsers, store_feed, "feed", "store")

    for handler in (flatten, load_typed, quarantine_lines, consolidate):
        add_store_format_option(add_command(subparsers, handler, "store", "output"))
    export_parser = add_command(subparsers, export_sequence, "store", "output")
    add_chunk_size_option(export_parser)
    add_store_format_option(export_parser)
    rank_parser = add_command(subparsers, best_station, "store", "output", "metadata")
    rank_parser.add_argument(
        "--output-files",
        type=int,
        default=exports.DEFAULT_OUTPUT_FILES,
        help="a year goes to file year modulo this",
    )
    rank_parser.add_argument(
        "--measure-field",
        type=int,
        default=DEFAULT_MEASURE,
        help="field to sum, from 0",
    )
    rank_parser.add_argument(
        "--months",
        type=int,
        nargs="+",
        choices=range(1, 13),
        default=WINTER_MONTHS,
        metavar="M",
        help="the season",
    )
    rank_parser.add_argument(
        "--max-class",
        type=int,
        default=MAX_CLASS,
        help="worst classification that competes",
    )
    rank_parser.add_argument(
        "--states",
        nargs="+",
        default=CONTIGUOUS_STATES,
        metavar="CODE",
        help="states that compete",
    )
    add_store_format_option(rank_parser)
    add_strict_option(rank_parser, "a malformed metadata line")
    add_command(subparsers, run_all, "landing", "metadata", "folder")
