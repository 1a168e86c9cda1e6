"""Calculate and audit eligibility and costs for commute bonuses and wellness days.

A TABLE is a catalog name, a Parquet path (anything with a slash) or db:NAME in the database at
PERKMILL_DB_URL. The exit status is 1 if a run or a check fails.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from perkmill.catalog import discover_queries
from perkmill.cli.commands import COMMANDS
from perkmill.session import build_session
from perkmill.sources.scratch import scratch_space

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:34}{query.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("perkmill").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with scratch_space(spark):
            COMMANDS[args.command].run(spark, args)
    except (AnalysisException, OSError, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="perkmill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    subparsers.add_parser("list", help="List the named queries.")
    return parser
