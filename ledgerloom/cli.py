"""Command-line interface with one subcommand per warehouse job."""

import argparse
import json
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from pathlib import Path

from ledgerloom.errors import LedgerError
from ledgerloom.functions.accounts import DEFAULT_CONVENTIONS, Conventions
from ledgerloom.functions.text import LEGACY_ENCODING
from ledgerloom.periods import Period
from ledgerloom.plans import exchange, load, marts, upkeep
from ledgerloom.plans.month_end import close_month
from ledgerloom.session import build_session
from ledgerloom.sources.database import Database
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.tables import DETAIL_TABLES, FORM_101_COPY

Handler = Callable[[Warehouse, argparse.Namespace], None]
_COMMANDS: dict[str, tuple[Handler, tuple]] = {}
_COMMANDS_ALLOWING_EMPTY_WAREHOUSE = (
    "init load load-strict load-archive check repair close import fetch".split()
)


def _command(name: str, *arguments: tuple[str, dict]) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = (handler, arguments)
        return handler

    return register


def _argument(name: str, help: str, **options) -> tuple[str, dict]:
    return name, {"help": help, **options}


def _date_argument(name: str, help: str, **options) -> tuple[str, dict]:
    return _argument(name, f"{help}, as yyyy-mm-dd", type=date.fromisoformat, **options)


def _flag_argument(name: str, help: str) -> tuple[str, dict]:
    return _argument(name, help, action="store_true")


_EXTRACTS_ARG = _argument("extracts", "the delivery folder")
_LOAD_OPTION_ARGS = (
    _flag_argument("--keep-repeats", "keep identical postings"),
    _argument(
        "--legacy-encoding", "for files that aren't UTF-8", default=LEGACY_ENCODING
    ),
    _flag_argument(
        "--absent-postings-are-empty", "clear the postings if their extract is absent"
    ),
    _flag_argument(
        "--require-complete",
        "refuse a delivery that lacks an extract, header or column",
    ),
)
_DATE_RANGE_ARGS = (
    _date_argument("first", "the first day"),
    _date_argument("last", "the last day, if another", nargs="?"),
)
_TABLE_ARG = _argument("table", "a warehouse table, with or without its namespace")
_DATABASE_ARGS = (
    _argument(
        "connection", 'a JSON file with the JDBC "url" and "properties"', type=Path
    ),
    _argument("database_table", "the table's name in the database"),
)


def _parse_load_options(args: argparse.Namespace) -> load.LoadOptions:
    return load.LoadOptions(
        *(getattr(args, option.name) for option in fields(load.LoadOptions))
    )


def _parse_conventions(args: argparse.Namespace) -> Conventions:
    return Conventions(tuple(args.rouble_codes.split(",")), open_ended=args.open_ended)


def _read_database_config(args: argparse.Namespace) -> Database:
    return Database(**json.loads(args.connection.read_text()))


@_command("init")
def _init(warehouse, args):
    """Create any missing detail, mart and log tables."""
    warehouse.create_tables()


@_command(
    "load",
    _EXTRACTS_ARG,
    _argument(
        "--only", "load only these", nargs="+", choices=[t.name for t in DETAIL_TABLES]
    ),
    *_LOAD_OPTION_ARGS,
)
def _load(warehouse, args):
    """Load a delivery, quarantining invalid rows. Resumes an interrupted load."""
    tables = [
        table for table in DETAIL_TABLES if not args.only or table.name in args.only
    ]
    for counts in load.load_detail_layer(
        warehouse, args.extracts, tables, _parse_load_options(args)
    ):
        print(counts)


@_command("load-strict", _EXTRACTS_ARG, *_LOAD_OPTION_ARGS)
def _load_strict(warehouse, args):
    """Load a delivery into all six tables at once, or reject it on any validation error."""
    load.load_all_or_nothing(warehouse, args.extracts, _parse_load_options(args))


@_command("check", _EXTRACTS_ARG, *_LOAD_OPTION_ARGS)
def _check(warehouse, args):
    """Validate a delivery without loading it, writing invalid fields to extract_violations."""
    load.check_delivery(warehouse, args.extracts, _parse_load_options(args))


@_command(
    "repair", _EXTRACTS_ARG, _argument("repaired", "a new folder"), *_LOAD_OPTION_ARGS
)
def _repair(warehouse, args):
    """Copy a delivery without its invalid and superseded rows."""
    load.write_repaired_delivery(
        warehouse.spark, args.extracts, args.repaired, _parse_load_options(args)
    )


@_command("load-archive", _EXTRACTS_ARG)
def _load_archive(warehouse, args):
    """Load the archived posting files into a single table."""
    exchange.load_posting_archive(warehouse, args.extracts)


@_command("seed", _date_argument("day", "the snapshot's day"))
def _seed(warehouse, args):
    """Seed the balance mart from a snapshot."""
    marts.seed_balances(warehouse, args.day, _parse_conventions(args))


@_command("turnover", *_DATE_RANGE_ARGS)
def _build_turnover(warehouse, args):
    """Populate the turnover mart for a date or date range."""
    marts.fill_turnover(warehouse, args.first, args.last, _parse_conventions(args))


@_command(
    "balances",
    *_DATE_RANGE_ARGS,
    _argument("--days-per-step", "publish in steps", type=int),
)
def _build_balances(warehouse, args):
    """Populate the balance mart for a date or date range. Resumes an interrupted run."""
    marts.fill_balances(
        warehouse, args.first, args.last, args.days_per_step, _parse_conventions(args)
    )


@_command(
    "report",
    _date_argument("run_date", "the day after the period"),
    _argument(
        "--foreign-closing",
        "the day on which foreign accounts close",
        choices=["last_day", "first_day"],
        default="last_day",
    ),
    _argument("--if-absent", "only add rows that are new in these columns", nargs="+"),
)
def _build_report(warehouse, args):
    """Build Form 101 for the month before the run date."""
    marts.fill_form_101(
        warehouse,
        args.run_date,
        foreign_closing=args.foreign_closing,
        if_absent=args.if_absent,
        conventions=_parse_conventions(args),
    )


@_command(
    "restate",
    _argument("extract", "the corrected posting file"),
    *_DATE_RANGE_ARGS,
    *_LOAD_OPTION_ARGS,
)
def _restate(warehouse, args):
    """Replace the postings in a date range and restate turnover, later balances and reports."""
    period = Period(args.first, args.last or args.first)
    with load.read_posting_corrections(
        warehouse, args.extract, _parse_load_options(args)
    ) as corrections:
        restated_days = marts.restate_postings(
            warehouse, corrections, period, _parse_conventions(args)
        )
    print(f"restated the balances of {len(restated_days)} days")


@_command("rebuild", *_DATE_RANGE_ARGS)
def _rebuild(warehouse, args):
    """Truncate the three marts and rebuild them for a date range."""
    marts.rebuild_marts(
        warehouse, Period(args.first, args.last or args.first), _parse_conventions(args)
    )


@_command(
    "close",
    _EXTRACTS_ARG,
    _date_argument("run_date", "the day after the month"),
    _argument("--export-file", "where the report goes; by default into the warehouse"),
    *_LOAD_OPTION_ARGS,
)
def _close_month(warehouse, args):
    """Run the full month-end close. Resumes an interrupted run."""
    settings = (_parse_load_options(args), _parse_conventions(args))
    close_month(warehouse, args.extracts, args.run_date, args.export_file, *settings)


@_command(
    "export",
    _TABLE_ARG,
    _argument("file", "the CSV file"),
    _flag_argument("--doubles", "round to doubles"),
    _flag_argument("--in-parts", "write a folder of files in parallel"),
)
def _export(warehouse, args):
    """Write a table to a CSV file."""
    exchange.export_table(
        warehouse, args.table, args.file, not args.doubles, args.in_parts
    )


@_command(
    "import",
    _argument("location", "a CSV file or a folder of them"),
    _argument("table", "the receiving table", nargs="?", default=FORM_101_COPY.name),
    _flag_argument("--replace", "replace the periods that the files hold"),
    _flag_argument(
        "--strict-header", "refuse files whose header doesn't fit the table"
    ),
)
def _import(warehouse, args):
    """Append CSV files to a table, by default the Form 101 copy."""
    options = {"replace_days": args.replace, "strict_header": args.strict_header}
    exchange.import_files(warehouse, args.location, args.table, **options)


@_command(
    "consolidate", _argument("folder", "holds a folder of report files per branch")
)
def _consolidate(warehouse, args):
    """Consolidate branch trial balances into dm.dm_f101_consolidated_f."""
    exchange.consolidate_reports(
        warehouse, args.folder, conventions=_parse_conventions(args)
    )


@_command(
    "publish",
    _TABLE_ARG,
    *_DATABASE_ARGS,
    _flag_argument("--replace", "drop an existing database table"),
)
def _publish(warehouse, args):
    """Copy a table into a relational database."""
    database = _read_database_config(args)
    exchange.publish_table(
        warehouse, args.table, database, args.database_table, args.replace
    )


@_command(
    "fetch",
    _TABLE_ARG,
    *_DATABASE_ARGS,
    _argument("split_on", "a number or date column"),
)
def _fetch(warehouse, args):
    """Copy a table from a relational database."""
    exchange.fetch_table(
        warehouse,
        _read_database_config(args),
        args.database_table,
        args.table,
        args.split_on,
    )


@_command("clone", _TABLE_ARG, _argument("copy", "the new table's name"))
def _clone(warehouse, args):
    """Create an empty table with the schema of an existing table."""
    upkeep.clone_table(warehouse, args.table, args.copy)


@_command("truncate", _TABLE_ARG)
def _truncate(warehouse, args):
    """Delete all rows from a table."""
    upkeep.truncate_table(warehouse, args.table)


@_command("compact", _TABLE_ARG)
def _compact(warehouse, args):
    """Compact a table into fewer files."""
    upkeep.compact_table(warehouse, args.table)


@_command("unused")
def _list_unused_folders(warehouse, args):
    """List folders that are no longer referenced by any table."""
    for folder in warehouse.unused_folders():
        print(folder)


@_command(
    "sql",
    _argument("query", "Spark SQL over the tables, with or without their namespaces"),
    _argument("--rows", "how many rows to show", type=int, default=50),
)
def _run_sql(warehouse, args):
    """Run a SQL query against the warehouse and show the result."""
    warehouse.expose()
    for table in warehouse.tables():
        warehouse.spark.table(table.full_name).createOrReplaceTempView(table.name)
    warehouse.spark.sql(args.query).show(args.rows, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, exiting with 1 on a rejected delivery, unknown table or missing folder."""
    parser = argparse.ArgumentParser(
        prog="ledgerloom", description="A bank's ledger warehouse."
    )
    parser.add_argument("--warehouse", required=True, help="the warehouse's location")
    parser.add_argument(
        "--open-ended", action="store_true", help="a null end date means no end"
    )
    parser.add_argument(
        "--rouble-codes",
        default=",".join(DEFAULT_CONVENTIONS.rouble_codes),
        help="the base currency's codes",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument, options in arguments:
            subparser.add_argument(argument, **options)
    args = parser.parse_args(argv)
    if getattr(args, "last", None) and args.last < args.first:
        parser.error("the last day is before the first")
    handler, _ = _COMMANDS[args.command]
    warehouse = Warehouse(build_session(), args.warehouse)
    if (
        not warehouse.tables()
        and args.command not in _COMMANDS_ALLOWING_EMPTY_WAREHOUSE
    ):
        parser.exit(
            1, f"{parser.prog}: there is no warehouse at {warehouse.location}\n"
        )
    try:
        handler(warehouse, args)
    except (LedgerError, FileNotFoundError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
