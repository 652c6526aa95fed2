"""Commands that maintain tables through batch or streaming updates."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from sunledger.cli.arguments import (
    Commands,
    add_command,
    add_strict_option,
    print_counts,
    print_report,
    read_feed,
    read_stations,
)
from sunledger.plans import feed_tables, registry
from sunledger.plans.winter_totals import WinterTotals
from sunledger.schemas import HOURLY_READINGS, STATION_FILES
from sunledger.sources.filesystem import Location
from sunledger.sources.landing import read_landed_files
from sunledger.sources.metadata_csv import read_metadata_lines
from sunledger.sources.store import KeyedStore, read_station_years
from sunledger.sources.tables import write_table
from sunledger.streaming import feed_streams, runner, silences, store_streams

# Factory for each kind of incrementally updated table.
TABLES = {
    "store": lambda spark, path: KeyedStore(spark, path).table,
    "registry": registry.registry_table,
    "winter-totals": lambda spark, path: WinterTotals(spark, path).totals,
    "current-readings": lambda spark, path: feed_tables.CurrentReadings(
        spark, path
    ).table,
    "daily-insolation": feed_tables.daily_table,
    "winners": store_streams.winners_table,
    "counters": store_streams.counters_table,
    "readings": feed_streams.readings_table,
    "daily-energy": feed_streams.daily_energy_table,
    "health": feed_streams.health_table,
    "silences": silences.silences_table,
}
STREAMS = (
    "store",
    "winners",
    "counters",
    "readings",
    "daily-energy",
    "health",
    "silences",
)


def load_stations(spark: SparkSession, args: Namespace) -> None:
    """Validate the metadata CSV and write it as a typed table."""
    registry.load_stations(
        read_metadata_lines(spark, args.metadata), args.output, args.strict
    )


def merge_stations(spark: SparkSession, args: Namespace) -> None:
    """Upsert a new version of the metadata into the registry, writing malformed lines to the output."""
    lines_df = read_metadata_lines(spark, args.metadata)
    merged_df = registry.upsert_registry(
        lines_df, registry.registry_table(spark, args.table), args.output
    )
    print_counts(merged_df, "change")


def merge_totals(spark: SparkSession, args: Namespace) -> None:
    """Merge new archives into the winter totals and refresh the top station for each year."""
    totals = WinterTotals(spark, args.folder)
    stations_df = read_stations(spark, args)
    if args.start_from:
        totals.build(read_station_years(spark, args.start_from), stations_df)
    totals.merge(read_landed_files(spark, args.landing), stations_df)


def merge_readings(spark: SparkSession, args: Namespace) -> None:
    """Upsert incoming readings, keeping the latest version of each station-hour."""
    feed_tables.CurrentReadings(spark, args.table).merge(read_feed(spark, args))


def _build_stream_writer(spark: SparkSession, args: Namespace) -> DataStreamWriter:
    def read_stream(schema: str) -> DataFrame:
        return runner.watch_folder(spark, args.inbox, schema, args.files_per_batch)

    match args.kind:
        case "store":
            return store_streams.ingest_landing_folder(
                spark, args.inbox, args.table, args.files_per_batch
            )
        case "winners":
            return store_streams.track_winners(
                read_stream(STATION_FILES), read_stations(spark, args), args.table
            )
        case "counters":
            return store_streams.track_quality(
                read_stream(STATION_FILES), read_stations(spark, args), args.table
            )
        case "readings":
            return feed_streams.land_readings(read_stream(HOURLY_READINGS), args.table)
        case "daily-energy":
            return feed_streams.track_daily_energy(
                read_stream(HOURLY_READINGS), args.table
            )
        case "health":
            return feed_streams.track_health(
                read_stream(HOURLY_READINGS), read_stations(spark, args), args.table
            )
        case _:
            return silences.track_silences(read_stream(HOURLY_READINGS), args.table)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Update a table from a stream of files arriving in a folder, resuming from the last checkpoint."""
    runner.start(
        spark, _build_stream_writer(spark, args), args.every
    ).awaitTermination()


def snapshot(spark: SparkSession, args: Namespace) -> None:
    """Export a table's current rows as plain Parquet for use by other tools."""
    Location(spark, args.table).require_present()
    is_store = args.kind == "store"
    df = (
        KeyedStore(spark, args.table).records()
        if is_store
        else TABLES[args.kind](spark, args.table).read()
    )
    write_table(df, args.output)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table's batches into one and print the obsolete folders."""
    Location(spark, args.table).require_present()
    table = TABLES[args.kind](spark, args.table)
    table.compact()
    print_report({"obsolete": table.obsolete_folders()})


def register(subparsers: Commands) -> None:
    add_strict_option(
        add_command(subparsers, load_stations, "metadata", "output"), "a malformed line"
    )
    add_command(subparsers, merge_stations, "metadata", "table", "output")
    totals_parser = add_command(
        subparsers, merge_totals, "landing", "stations", "folder"
    )
    totals_parser.add_argument(
        "--start-from", metavar="STORE", help="first build the totals from these files"
    )
    add_command(subparsers, merge_readings, "feed", "table")

    stream_parser = add_command(subparsers, stream, "inbox", "table")
    stream_parser.add_argument(
        "--kind", choices=STREAMS, required=True, help="the table to keep"
    )
    stream_parser.add_argument("--stations", help="Parquet table of typed stations")
    stream_parser.add_argument(
        "--files-per-batch", type=int, default=runner.FILES_PER_BATCH
    )
    stream_parser.add_argument(
        "--every", help="keep running and look this often, such as '5 minutes'"
    )

    for parser in (
        add_command(subparsers, snapshot, "table", "output"),
        add_command(subparsers, compact, "table"),
    ):
        parser.add_argument(
            "--kind", choices=TABLES, required=True, help="which job keeps the table"
        )
