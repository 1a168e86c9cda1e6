"""Option builders and argument parsers shared by the CLI commands."""

import argparse
from collections.abc import Iterable
from dataclasses import replace
from datetime import date
from decimal import Decimal, InvalidOperation
from typing import NamedTuple

from perkmill.plans.ingest.loads import ReadOptions
from perkmill.policy import Policy
from perkmill.sources.tables import Table, open_table


class Option(NamedTuple):
    """The arguments of one `add_argument` call."""

    flag: str
    details: dict[str, object]


def option(flag: str, help_text: str, **kwargs: object) -> Option:
    """Define an option. Extra keyword arguments are passed to `add_argument`."""
    return Option(flag, {"help": help_text, **kwargs})


def choice(name: str, help_text: str, choices: Iterable[str]) -> Option:
    """Define a positional argument with a fixed set of choices."""
    return option(name, help_text, choices=list(choices))


def table(flag: str, help_text: str, *, required: bool = True) -> Option:
    """Define an option that is parsed as a `Table`."""
    return option(
        flag, help_text, metavar="TABLE", type=_parse_table, required=required
    )


def folder(flag: str, help_text: str, **kwargs: object) -> Option:
    """Define a required option for a path on the cluster's shared file system."""
    return option(flag, help_text, metavar="FOLDER", required=True, **kwargs)


def month(flag: str, help_text: str) -> Option:
    """Define a required `YYYY-MM` option, parsed as the first day of the month."""
    return option(flag, help_text, metavar="YYYY-MM", type=_parse_month, required=True)


def build_policy(args: argparse.Namespace) -> Policy:
    """Build the policy from defaults, overridden by the policy file and then by CLI options."""
    policy = Policy.from_file(args.policy) if args.policy else Policy()
    overrides = {
        kwargs["dest"]: getattr(args, kwargs["dest"])
        for _, kwargs in _POLICY_OVERRIDE_OPTIONS
    }
    return replace(
        policy,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def build_read_options(args: argparse.Namespace) -> ReadOptions:
    """Build the file parsing options from the `READ_OPTIONS` arguments."""
    return ReadOptions(tuple(args.missing), args.numeric_ids)


def _parse_table(text: str) -> Table:
    try:
        return open_table(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _parse_decimal(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation as error:
        raise argparse.ArgumentTypeError(f"not a number: {text}") from error


_POLICY_OVERRIDE_OPTIONS = (
    option(
        "--as-of",
        "reporting day; today by default",
        dest="as_of",
        type=date.fromisoformat,
    ),
    option(
        "--rate",
        "share of salary paid as the bonus",
        dest="bonus_rate",
        type=_parse_decimal,
    ),
    option(
        "--threshold", "activities needed for the days", dest="min_activities", type=int
    ),
    option(
        "--daily-cost",
        "price of one wellness day",
        dest="daily_cost",
        type=_parse_decimal,
    ),
    option(
        "--budget",
        "most that both benefits may cost",
        dest="budget",
        type=_parse_decimal,
    ),
)
POLICY_OPTIONS = (
    option("--policy", "TOML file of policy attributes", metavar="FILE"),
    *_POLICY_OVERRIDE_OPTIONS,
)
READ_OPTIONS = (
    option(
        "--missing",
        "further words for a missing value",
        nargs="+",
        default=(),
        metavar="WORD",
    ),
    option(
        "--numeric-ids", "match ids made of digits by their value", action="store_true"
    ),
)
