"""Commands that publish tables derived from the live feed."""

from argparse import Namespace

from pyspark.sql import SparkSession

from sunledger.cli.arguments import (
    Commands,
    add_command,
    print_counts,
    read_feed,
    read_stations,
)
from sunledger.models.day_shapes import DEFAULT_N_CLUSTERS, cluster_days
from sunledger.operators.feed import complete_days
from sunledger.operators.hourly import MAX_GAP_HOURS
from sunledger.plans import feed_tables
from sunledger.sources.tables import write_table


def daily(spark: SparkSession, args: Namespace) -> None:
    """Create or replace the table of daily insolation per station."""
    feed_tables.publish_daily_insolation(read_feed(spark, args), args.table)


def screen(spark: SparkSession, args: Namespace) -> None:
    """Split the readings into valid rows and rows that violate a physical limit."""
    print_counts(
        feed_tables.screen_physical_limits(read_feed(spark, args), args.output), "rule"
    )


def repair(spark: SparkSession, args: Namespace) -> None:
    """Write the hourly series with short gaps interpolated and flagged."""
    feed_tables.publish_repaired_series(
        read_feed(spark, args), args.output, args.max_gap_hours
    )


def typical_year(spark: SparkSession, args: Namespace) -> None:
    """Write the most typical year per station and calendar month, and the hourly readings for those months."""
    feed_tables.publish_typical_year(read_feed(spark, args), args.output)


def coverage(spark: SparkSession, args: Namespace) -> None:
    """Write mergeable sketches of station-hours per state and year, and their cardinality estimates."""
    feed_df = read_feed(spark, args)
    stations_df = read_stations(spark, args)
    write_table(
        feed_tables.publish_coverage(feed_df, stations_df, f"{args.output}/sketches"),
        f"{args.output}/estimates",
    )


def day_shapes(spark: SparkSession, args: Namespace) -> None:
    """Cluster daily solar profiles, and write the cluster means and each station-day's assignment."""
    clusters = cluster_days(complete_days(read_feed(spark, args)), args.shapes)
    write_table(clusters.means, f"{args.output}/means")
    write_table(clusters.days, f"{args.output}/days")


def register(subparsers: Commands) -> None:
    add_command(subparsers, daily, "feed", "table")
    add_command(subparsers, screen, "feed", "output")
    repair_parser = add_command(subparsers, repair, "feed", "output")
    repair_parser.add_argument(
        "--max-gap-hours", type=int, default=MAX_GAP_HOURS, help="longest gap to fill"
    )
    add_command(subparsers, typical_year, "feed", "output")
    add_command(subparsers, coverage, "feed", "stations", "output")
    shapes_parser = add_command(subparsers, day_shapes, "feed", "output")
    shapes_parser.add_argument(
        "--shapes",
        type=int,
        default=DEFAULT_N_CLUSTERS,
        help="how many shapes to learn",
    )
