"""Command-line interface, run as ``python -m sunledger COMMAND ...`` or through ``spark-submit``."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException

import sunledger
from sunledger.cli import analysis, archives, downloads, feed, tables
from sunledger.session import build_session

log = logging.getLogger(__name__)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sunledger", description=sunledger.__doc__)
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; by default that of spark-submit",
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for command_module in (downloads, archives, tables, feed, analysis):
        command_module.register(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 0 on success, 1 on failure and 2 on a usage error."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(sunledger.__name__).setLevel(logging.INFO)
    try:
        args.run(build_session(args.master), args)
    except (OSError, ValueError, AnalysisException) as error:
        log.error("%s failed: %s", args.command, error)
        return 1
    return 0
