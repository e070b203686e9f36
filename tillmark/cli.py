"""Command-line interface: one subcommand per job or report, with its parameters as options."""

import argparse
import dataclasses
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import datetime, timezone

from tillmark.operators.growth.eligibility import GrowthRules
from tillmark.plans.catalog import Plan, discover_plans, is_job, summary
from tillmark.session import build_session
from tillmark.sources.readers import Sources
from tillmark.sources.schemas import SchemaError
from tillmark.sources.warehouse import Warehouse

# ``prefix`` is common to all subcommands. A database connection contains credentials, which should
# not be passed on the command line.
_NON_CLI_PARAMS = ("prefix", "database")


def main(argv: Sequence[str] | None = None) -> int:
    """Run the named plan and show the first rows of its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillmark").setLevel(logging.INFO)
    plan, options = args.plan, _get_plan_options(args)
    spark = build_session(f"tillmark {plan.__name__}")
    try:
        if is_job(plan):
            options |= {"output_dir": args.output, "prefix": args.prefix}
        result_df = plan(spark, Sources(args.input, dict(args.source)), **options)
    except SchemaError as error:
        print(f"tillmark: {error}", file=sys.stderr)
        return 1
    if args.output and not is_job(plan):
        result_df = Warehouse(spark, args.output, args.prefix).replace(
            plan.__name__, result_df
        )
    if args.show:
        result_df.show(args.show)
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each plan."""
    parser = argparse.ArgumentParser(
        "tillmark", description="Brand analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(
        required=True, metavar="NAME", title="jobs and reports"
    )
    for name, plan in discover_plans().items():
        subparser = subparsers.add_parser(
            name, help=summary(plan), description=inspect.getdoc(plan)
        )
        subparser.set_defaults(plan=plan)
        subparser.add_argument("--input", help="folder with the input tables")
        subparser.add_argument(
            "--source",
            nargs=2,
            action="append",
            default=[],
            metavar=("INPUT", "TABLE_OR_QUERY"),
            help="take an input from the catalog instead",
        )
        subparser.add_argument("--output", help="folder to publish to")
        subparser.add_argument(
            "--prefix", default="", help="prefix of the published tables' names"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        for option, default in _get_option_defaults(plan).items():
            _add_option(subparser, option, default)
    return parser


def _get_option_defaults(plan: Plan) -> dict[str, object]:
    return {
        name: parameter.default
        for name, parameter in inspect.signature(plan).parameters.items()
        if parameter.kind is parameter.KEYWORD_ONLY and name not in _NON_CLI_PARAMS
    }


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    """Add an option, inferring its type from the parameter's default value."""
    match default:
        case GrowthRules():
            for rule, value in dataclasses.asdict(default).items():
                _add_option(parser, rule, value)
            return
        case bool():
            kwargs = {"action": argparse.BooleanOptionalAction}
        case None if name == "slices":
            kwargs = {
                "action": "append",
                "nargs": 2,
                "metavar": ("CATEGORY", "QUARTER"),
            }
        case ():
            kwargs = {"nargs": "+"}
        case tuple():
            kwargs = {"type": type(default[0]), "nargs": len(default)}
        case datetime():
            kwargs = {"type": _instant}
        case _:
            kwargs = {"type": str if default is None else type(default)}
    flag = "--" + name.replace("_", "-")
    parser.add_argument(flag, default=default, help="default: %(default)s", **kwargs)


def _get_plan_options(args: argparse.Namespace) -> dict[str, object]:
    values = vars(args)
    return {
        name: (
            GrowthRules(**{rule: values[rule] for rule in dataclasses.asdict(default)})
            if isinstance(default, GrowthRules)
            else values[name]
        )
        for name, default in _get_option_defaults(args.plan).items()
    }


def _instant(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)
