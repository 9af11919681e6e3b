"""Run a job, a stream, an export or a ready-made query."""

import logging
from argparse import ArgumentParser, BooleanOptionalAction
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from tallyhouse import commands
from tallyhouse.catalog import QUERIES
from tallyhouse.errors import TallyhouseError
from tallyhouse.session import SPARK_TUNING_CONFIG
from tallyhouse.sources.layers import (
    DEFAULT_ENVIRONMENT,
    VERSION_STAMP_FORMAT,
    format_version_stamp,
)
from tallyhouse.sources.scratch import scratch_scope

log = logging.getLogger("tallyhouse")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return the process's exit status."""
    args = _build_parser().parse_args(argv)
    if args.run is None:
        for name, query in QUERIES.items():
            print(f"{name:34}{query.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        with scratch_scope():
            spark = (
                SparkSession.builder.appName("tallyhouse")
                .config(map=SPARK_TUNING_CONFIG)
                .getOrCreate()
            )
            args.run(spark, args)
    except TallyhouseError as error:
        log.error("%s", error)
        return 1
    return 0


def time_stamp(text: str) -> str:
    """Accept only ``YYYYMMDD_HHMMSS``, as any other version would sort wrongly among the rest."""
    return format_version_stamp(datetime.strptime(text, VERSION_STAMP_FORMAT))


def separator(text: str) -> str:
    """Accept ``tab`` for the character that is hard to type."""
    return "\t" if text == "tab" else text


def _lake(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--root", required=True, help="folder or URI that holds the layers"
    )
    parser.add_argument(
        "--environment", default=DEFAULT_ENVIRONMENT, help="default: %(default)s"
    )


def _stamp(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--stamp", type=time_stamp, help="the run's version; default: now, in UTC"
    )


def _as_of(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--as-of", type=time_stamp, help="ignore the versions after this stamp"
    )


def _strict(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--strict", action="store_true", help="fail on any malformed time"
    )


def _statements(parser: ArgumentParser) -> None:
    either = parser.add_mutually_exclusive_group()
    either.add_argument(
        "--statements", help="folder of the bank's statement_*.csv exports"
    )
    either.add_argument("--uploads", help="Parquet table of uploaded statement files")


def _dialect(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--separator", type=separator, default=",", help="a character, or 'tab'"
    )
    parser.add_argument(
        "--encoding",
        action="append",
        help="default: UTF-8; repeat it to try several in turn",
    )


def _booking_order(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--booking-order",
        action="store_true",
        help="read newest-first statements from their end",
    )


def _rules(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--rules", help="Parquet table of the rules that give transaction types"
    )


def _lines(parser: ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--lines", required=required, help="Parquet table of statement lines"
    )


def _workbooks(parser: ArgumentParser) -> None:
    either = parser.add_mutually_exclusive_group(required=True)
    either.add_argument(
        "--workbooks", help="folder of <holder_id>/<sheet name>.csv files"
    )
    either.add_argument("--worksheet-rows", help="Parquet table of worksheet rows")


def _snapshots(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--snapshots", required=True, help="Parquet table of valuation copies"
    )


def _copies(parser: ArgumentParser) -> None:
    _snapshots(parser)
    parser.add_argument(
        "--cashflows", required=True, help="Parquet table of cashflow copies"
    )


def _platforms(parser: ArgumentParser) -> None:
    either = parser.add_mutually_exclusive_group()
    either.add_argument(
        "--platform", action="append", help="a pension platform; may be repeated"
    )
    either.add_argument(
        "--platforms", help="Parquet table of platforms and their asset classes"
    )


def _output(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="new folder for the result; default: print its top rows"
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *options: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        added = subparsers.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        for add_options in options:
            add_options(added)
        return added

    ledger = command(
        commands.ledger, _lake, _statements, _dialect, _rules, _booking_order, _stamp
    )
    ledger.add_argument(
        "--by-currency",
        action=BooleanOptionalAction,
        help="a ledger per account and file currency; default: with --statements or if last time",
    )
    command(commands.take_up, _lake, _dialect, _rules, _booking_order, _stamp, _output)
    command(commands.raw_changes, _lake, _output)
    command(commands.ledger_lines, _lake, _lines, _rules, _stamp, _strict)
    command(commands.repair_ledger, _lake, _lines, _stamp)
    merge = command(commands.merge_statements, _lake, _statements, _dialect, _rules)
    _lines(merge, required=False)
    command(commands.upsert_balances, _lake, _lines, _rules)
    command(commands.pensions, _lake, _workbooks, _dialect, _platforms, _stamp)
    command(commands.valuation_history, _lake, _snapshots, _platforms)
    command(
        commands.nightly,
        _lake,
        _lines,
        _copies,
        _platforms,
        _rules,
        _stamp,
        _strict,
        _output,
    )

    copies = command(
        commands.pension_copies, _lake, _copies, _platforms, _stamp, _strict
    )
    copies.add_argument("--backfill", action="store_true", help="stage every past run")

    dashboard = command(commands.dashboard, _lake, _as_of, _platforms, _output)
    dashboard.add_argument(
        "table", choices=[*commands.LEDGER_TABLES, *commands.PENSION_TABLES]
    )

    export = command(commands.export, _lake, _as_of, _platforms, _dialect)
    export.add_argument("dataset", choices=commands.EXPORT_DATASETS)
    export.add_argument("--output", required=True, help="new folder for the CSV files")

    convert = command(commands.convert, _lake, _dialect, _stamp)
    convert.add_argument("kind", choices=commands.DOMAINS)
    convert.add_argument(
        "--input", required=True, help="folder of the CSV files to convert"
    )
    convert.add_argument("--to-separator", type=separator, default=",")
    convert.add_argument("--to-encoding", default="UTF-8")

    versions = command(commands.versions, _lake, _output)
    versions.add_argument("domain", choices=commands.DOMAINS.values())
    versions.add_argument(
        "layer", choices=["raw", "cleansed", "staging", "exports", "reports"]
    )

    stream = command(commands.stream, _lake, _platforms, _rules, _dialect)
    stream.add_argument("source", choices=["files", "lines", "sheets"])
    stream.add_argument(
        "--every", help="poll at an interval like '1 minute' instead of ending"
    )
    stream.add_argument("--files-per-batch", type=int, default=10_000)

    query = command(commands.query, _output)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query.add_argument(
        "--tables", required=True, help="folder of <table>.parquet inputs"
    )

    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        run=None
    )
    return parser
