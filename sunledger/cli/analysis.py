"""Commands that run built-in queries, train models and score data."""

import datetime
import importlib
import inspect
import pkgutil
from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sunledger import queries
from sunledger.cli.arguments import Commands, add_command, print_report, read_feed
from sunledger.models.clearness import NextDayClearness
from sunledger.models.faults import SuspectMeasurements
from sunledger.models.holdout import HOLDOUT_START_DATE
from sunledger.models.irradiance import IrradianceFromWeather
from sunledger.sources.tables import write_table

LEARNERS = {
    "irradiance": IrradianceFromWeather,
    "clearness": NextDayClearness,
    "faults": SuspectMeasurements,
}


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in ``sunledger.queries`` that take ``(spark, data_dir)``, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            is_public_definition = (
                function.__module__ == module_info.name and not name.startswith("_")
            )
            if (
                is_public_definition
                and "data_dir" in inspect.signature(function).parameters
            ):
                queries_by_name[name] = function
    return queries_by_name


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on a data directory and write the result as Parquet."""
    write_table(get_builtin_queries()[args.name](spark, args.data_dir), args.output)


def train(spark: SparkSession, args: Namespace) -> None:
    """Train and save a model, and report its metrics on the holdout period."""
    feed_df = read_feed(spark, args)
    print_report(
        LEARNERS[args.model]().train(feed_df, args.output, args.held_out_from).metrics
    )


def score(spark: SparkSession, args: Namespace) -> None:
    """Score new readings with a saved model."""
    feed_df = read_feed(spark, args)
    write_table(LEARNERS[args.model]().score(feed_df, args.folder), args.output)


def register(subparsers: Commands) -> None:
    query_parser = add_command(subparsers, query, "data_dir", "output")
    query_parser.add_argument(
        "--name",
        choices=sorted(get_builtin_queries()),
        required=True,
        metavar="NAME",
        help="%(choices)s",
    )
    train_parser = add_command(subparsers, train, "feed", "output")
    train_parser.add_argument(
        "--held-out-from", type=datetime.date.fromisoformat, default=HOLDOUT_START_DATE
    )
    for parser in (
        train_parser,
        add_command(subparsers, score, "feed", "folder", "output"),
    ):
        parser.add_argument("--model", choices=LEARNERS, required=True)
