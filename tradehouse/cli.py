"""Command-line interface. Each subcommand runs one step of the yearly pipeline on a warehouse."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from tradehouse.model.feed import DEFAULT_YEAR, MONTHS
from tradehouse.model.star import FACTS
from tradehouse.operators.constraints import ConstraintViolation
from tradehouse.plans.exports import GOLD_TABLES, export_gold
from tradehouse.plans.month_append import append_months
from tradehouse.plans.month_replace import AmbiguousMonth, replace_month
from tradehouse.plans.rebuild import control_totals, rebuild
from tradehouse.plans.repair import QUARANTINED_MEMBERS, quarantine_of, repair
from tradehouse.plans.reporting import (
    deliver_analyses,
    publish_warehouse,
    read_analysis,
    refresh_olap,
)
from tradehouse.plans.sql_scripts import ScriptError, run_scripts
from tradehouse.plans.staging import IncompleteLoad, build_load_report
from tradehouse.plans.star_load import validate_star
from tradehouse.plans.yearly import load_folder
from tradehouse.runtime import build_session
from tradehouse.sources.csv_files import UnreadableFeed, read_monthly_files
from tradehouse.sources.warehouse import TableNotFoundError, Warehouse

_USER_ERRORS = (
    AmbiguousMonth,
    ConstraintViolation,
    FileExistsError,
    IncompleteLoad,
    TableNotFoundError,
    ScriptError,
    UnreadableFeed,
)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tradehouse").setLevel(logging.INFO)
    try:
        args.run(Warehouse(build_session(), args.warehouse), args)
    except _USER_ERRORS as error:
        raise SystemExit(f"tradehouse: {error}") from error


def _year(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run the whole process: rebuild, refresh, gold and report."""
    load_kwargs = {"year": args.year, "run_id": args.run_id}
    _show(
        load_folder(warehouse, args.bronze, args.gold, **load_kwargs).orderBy("name"),
        args,
    )
    _report(warehouse, args)


def _rebuild(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Rebuild the staging, dimension and fact tables from the monthly CSV files."""
    rebuild(
        warehouse,
        partial(_read_records, warehouse, args),
        year=args.year,
        months=args.months,
        rows_per_file=args.rows_per_file,
        silver=args.silver,
        run_id=args.run_id,
    )
    _show(build_load_report(warehouse).orderBy("file_path"), args)
    _show(control_totals(warehouse).orderBy("table_name"), args)


def _append(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Append the files for the given months, skipping any that are already loaded."""
    load_kwargs = {"year": args.year, "silver": args.silver}
    appended_files = append_months(
        warehouse, _read_records(warehouse, args), args.months, **load_kwargs
    )
    _show(appended_files.orderBy("file_path"), args)


def _replace(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Replace the data for the given months with their reissued files."""
    records = _read_records(warehouse, args)
    for month in args.months:
        loaded_files = replace_month(
            warehouse, records, month, year=args.year, silver=args.silver
        )
        _show(loaded_files.orderBy("file_path"), args)


def _repair(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load a repaired copy of the prior warehouse from a landing folder."""
    landed_tables = LandedTables(warehouse.spark, args.landing)
    repair(warehouse, landed_tables.prior_members(), landed_tables.prior_facts())
    for table in (QUARANTINED_MEMBERS, *map(quarantine_of, FACTS)):
        print(f"{table}: {warehouse.read(table).count()} row(s)")


def _refresh(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Recompute the four stored aggregates."""
    refresh_olap(warehouse)


def _gold(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Export dimensions and aggregates as CSV."""
    for table, row_count in export_gold(warehouse, args.gold, args.tables).items():
        print(f"{table}: {row_count} row(s)")


def _publish(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Register tables, views and aggregates in the session catalog under the dw schema."""
    publish_warehouse(warehouse)


def _report(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run, store and print the 24 standard analyses."""
    for code in deliver_analyses(warehouse, args.year):
        print(code)
        _show(read_analysis(warehouse, code), args)


def _sql(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run SQL files against the tables and views, and print the results."""
    for script, statement_number, result_df in run_scripts(warehouse, args.scripts):
        if result_df.columns:
            print(f"{script}, statement {statement_number}")
            _show(result_df, args)


def _validate(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Check all primary, business and foreign keys."""
    validate_star(warehouse)
    print("All keys hold.")


def _read_records(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    return read_monthly_files(warehouse.spark, args.bronze, args.year, args.months)


def _show(df: DataFrame, args: argparse.Namespace) -> None:
    df.show(args.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    month_kwargs = {
        "nargs": "+",
        "type": str.upper,
        "choices": MONTHS,
        "metavar": "MONTH",
    }
    arg_specs = {
        "--bronze": {
            "required": True,
            "help": "folder of monthly CSV files, at any depth",
        },
        "--landing": {
            "required": True,
            "help": "folder with the prior_* Parquet tables",
        },
        "--gold": {"required": True, "help": "folder for the CSV exports"},
        "--year": {
            "type": int,
            "default": DEFAULT_YEAR,
            "help": "default: %(default)s",
        },
        "--months": {
            **month_kwargs,
            "default": MONTHS,
            "help": "default: ENERO to DICIEMBRE",
        },
        "--rows-per-file": {
            "type": int,
            "help": "load only each file's first rows, as a trial",
        },
        "--silver": {"action": argparse.BooleanOptionalAction, "default": True},
        "--run-id": {"help": "repeat a stopped run's id to go on where it stopped"},
        "--tables": {
            "nargs": "+",
            "default": GOLD_TABLES,
            "help": "default: all sixteen",
        },
        "months": {**month_kwargs, "help": "Spanish month names, such as ENERO"},
        "scripts": {"nargs": "+", "help": "SQL files, run in this order"},
    }
    commands = {
        "year": (_year, "--bronze", "--gold", "--year", "--run-id"),
        "rebuild": (
            _rebuild,
            "--bronze",
            "--year",
            "--months",
            "--rows-per-file",
            "--silver",
            "--run-id",
        ),
        "append": (_append, "--bronze", "--year", "--silver", "months"),
        "replace": (_replace, "--bronze", "--year", "--silver", "months"),
        "repair": (_repair, "--landing"),
        "refresh": (_refresh,),
        "gold": (_gold, "--gold", "--tables"),
        "publish": (_publish,),
        "report": (_report, "--year"),
        "sql": (_sql, "scripts"),
        "validate": (_validate,),
    }
    parser = argparse.ArgumentParser(
        prog="tradehouse", description="A customs trade warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, *arg_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--warehouse", required=True, help="root folder of the warehouse"
        )
        subparser.add_argument(
            "--show", type=int, default=100, help="rows printed per result"
        )
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **arg_specs[arg_name])
    return parser
