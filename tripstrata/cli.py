"""Command-line interface for running warehouse jobs from a shell or a scheduler.

The exit status is 1 if a test or the reconciliation fails, and 2 if a request is rejected.
"""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripstrata.analyses import ANALYSES, AnalysisInputs, MissingInput, run_analysis
from tripstrata.functions.months import checked_month, file_of_month
from tripstrata.operators.cleaning import TripLimits
from tripstrata.operators.evolution import SchemaMismatch
from tripstrata.plans import bronze, gold, reconciliation, runs, silver, views
from tripstrata.plans.declared_tests import InvalidTestFileError, run_test_file
from tripstrata.plans.loading import LoadResult
from tripstrata.plans.view_tests import ColumnTestResults, run_tests
from tripstrata.plans.warehouse import Warehouse
from tripstrata.session import build_session
from tripstrata.sources.commit_log import ConcurrentCommitError, VersionNotFoundError
from tripstrata.sources.landing import LandingFolder
from tripstrata.sources.versioned import VersionedTable
from tripstrata.streaming.layers import load_bronze
from tripstrata.upkeep import compaction, history, restatement, spillover

# A handler returns the exit status, or None on success.
Handler = Callable[[Warehouse, argparse.Namespace], int | None]

# Request and input errors, for which the message is more useful than a traceback.
HANDLED_ERRORS = (
    bronze.LatePartsError,
    ConcurrentCommitError,
    FileNotFoundError,
    MissingInput,
    SchemaMismatch,
    InvalidTestFileError,
    VersionNotFoundError,
)

ROW_TABLES = ("bronze", "silver", "quarantine")
GOLD_TABLES = tuple(summary.name for summary in gold.SUMMARIES)
MONTH_OPTION = {"type": checked_month, "required": True, "metavar": "YYYY-MM"}
OPTIONS = {
    "table": {"choices": ROW_TABLES + GOLD_TABLES},
    "view": {"choices": views.STAGING_VIEWS + views.REPORT_VIEWS},
    "analysis": {
        "choices": sorted(ANALYSES),
        "metavar": "ANALYSIS",
        "help": "one of %(choices)s",
    },
    "statement": {
        "help": "a query; the trips are <database>_bronze.trips and <database>_silver.trips"
    },
    "--landing": {"required": True, "help": "folder with the monthly files"},
    "--checkpoint": {
        "required": True,
        "help": "shared folder for the stream's progress",
    },
    "--zones": {"help": "the zone lookup as Parquet, for analyses that name zones"},
    "--landed-in": {"help": "the landing folder, for analyses of its files"},
    "--checks": {
        "help": "the declared column checks as Parquet, for the analysis that runs them"
    },
    "--tests": {
        "required": True,
        "help": "JSON file that lists models, their columns and each column's tests",
    },
    "--month": MONTH_OPTION,
    "--first": MONTH_OPTION,
    "--last": MONTH_OPTION,
    "--revision": {
        "type": int,
        "required": True,
        "help": "number of the issue; the first issue is 0",
    },
    "--no-publish": {
        "action": "store_true",
        "help": "leave out the views and their tests",
    },
    "--version": {"type": int, "help": "an earlier version instead of the current one"},
    "--since": {"type": int, "required": True, "help": "the version to compare with"},
    "--to": {
        "type": int,
        "required": True,
        "help": "the version to restore; 0 is the empty table",
    },
    "--keep": {
        "type": int,
        "required": True,
        "help": "how many versions stay readable",
    },
    "--rows": {"type": int, "default": 50, "help": "how many rows to print"},
    "--output": {
        "help": "write all rows to this new Parquet folder instead of printing some"
    },
}
RESULT_OPTIONS = ("--rows", "--output")
COMMANDS: dict[str, tuple[Handler, tuple[str, ...]]] = {}


def command(name: str, *options: str) -> Callable[[Handler], Handler]:
    """Register a subcommand, using the handler's docstring as its help text."""

    def register(handler: Handler) -> Handler:
        COMMANDS[name] = handler, options
        return handler

    return register


@command("bronze", "--landing", "--month")
def _bronze(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load one month's file into bronze."""
    _print_loads(
        "bronze",
        [
            bronze.ingest_month(
                warehouse, _open_landing_folder(warehouse, args), args.month
            )
        ],
    )


@command("silver", "--month")
def _silver(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Clean one month of bronze data and load it into silver."""
    _print_loads("silver", [silver.transform_month(warehouse, args.month)])


@command("quarantine")
def _quarantine(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Write the rejected rows of every bronze month to the quarantine table."""
    _print_loads("quarantine", silver.quarantine_files(warehouse))


@command("gold")
def _gold(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Refresh the four gold tables."""
    _print_gold(runs.refresh_gold(warehouse))


@command("publish")
def _publish(warehouse: Warehouse, _: argparse.Namespace) -> int:
    """Publish the staging and report views, and run their column tests."""
    views.publish(warehouse)
    return _print_test_results(run_tests(warehouse.spark, views.read_views(warehouse)))


@command("test", "--tests")
def _test(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Run the column tests declared in a file against any tables and views."""
    results = run_test_file(warehouse, args.tests)
    results.as_report(warehouse.spark).show(len(results.failures), truncate=False)
    return _print_test_results(results)


@command("run", "--landing", "--month", "--no-publish")
def _run(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Run the full pipeline for one month: all layers, views and tests."""
    return _print_run_report(
        runs.run_month(
            warehouse,
            _open_landing_folder(warehouse, args),
            args.month,
            not args.no_publish,
        )
    )


@command("backfill", "--landing", "--first", "--last", "--no-publish")
def _backfill(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Backfill a range of months."""
    return _print_run_report(
        runs.backfill(
            warehouse,
            _open_landing_folder(warehouse, args),
            args.first,
            args.last,
            not args.no_publish,
        )
    )


@command("catch-up", "--landing", "--no-publish")
def _catch_up(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Backfill the months available in the landing folder."""
    return _print_run_report(
        runs.run_landed(
            warehouse, _open_landing_folder(warehouse, args), not args.no_publish
        )
    )


@command("drain", "--landing", "--checkpoint")
def _drain(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Stream all newly landed files into bronze, then stop."""
    loads = load_bronze(
        _open_landing_folder(warehouse, args), warehouse, args.checkpoint
    )
    _print_loads("bronze", loads)
    return _print_errors([load.problem for load in loads if load.problem])


@command("reconcile")
def _reconcile(warehouse: Warehouse, _: argparse.Namespace) -> int:
    """Reconcile each loaded file's row counts across bronze, silver and gold."""
    files = (
        reconciliation.audit_loads(warehouse).orderBy("source_file").collect()
    )  # one row per month
    for file in files:
        counts = f"bronze {file.bronze_rows:,}, silver {file.silver_rows:,}, gold {file.gold_trips:,}"
        print(
            f"{file.source_file}: {counts}{'' if file.reconciled else ' (the layers disagree)'}"
        )
    return int(not all(file.reconciled for file in files))


@command("resync")
def _resync(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Resync silver and gold with bronze."""
    for name, action in restatement.resync(warehouse).items():
        print(f"silver: {name} {action}")


@command("sql", "statement", *RESULT_OPTIONS)
def _sql(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Print or export the result of a query on the published tables and views."""
    views.publish(warehouse)
    _output_result(warehouse.spark.sql(args.statement), args)


@command("view", "view", *RESULT_OPTIONS)
def _view(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Print or export a staging or report view."""
    if args.report_window or not warehouse.is_published(args.view):
        views.publish(warehouse)
    _output_result(warehouse.spark.table(warehouse.qualified(args.view)), args)


@command("analyse", "analysis", "--zones", "--landed-in", "--checks", *RESULT_OPTIONS)
def _analyse(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run an audit, report or model on the loaded trips or on table metadata."""
    _output_result(
        run_analysis(
            args.analysis,
            AnalysisInputs(warehouse, args.zones, args.landed_in, args.checks),
        ),
        args,
    )


@command("restate", "--landing", "--month", "--revision")
def _restate(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Replace a month in all layers with a revised file."""
    revision = restatement.read_landed_revision(
        warehouse, _open_landing_folder(warehouse, args), args.month, args.revision
    )
    _print_loads("bronze", restatement.restate(warehouse, revision))


@command("withdraw", "--month")
def _withdraw(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Remove a month from all layers."""
    restatement.withdraw_files(warehouse, [file_of_month(args.month)])
    print(f"silver: {warehouse.silver.current().total_rows:,} rows are left")


@command("reclean")
def _reclean(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Reprocess all loaded months with the current cleaning limits."""
    _print_loads("silver", restatement.reclean(warehouse))


@command("recover-spilled", *RESULT_OPTIONS)
def _recover_spilled(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Merge valid trips delivered in an adjacent month's file into silver, and refresh gold."""
    _output_result(spillover.merge_spilled(warehouse).orderBy("pickup_date"), args)
    _print_gold(runs.refresh_gold_if_stale(warehouse))


@command("history", "table")
def _history(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Print a table's version history and growth summary."""
    table = _get_table(warehouse, args)
    table.history().orderBy("version_no").show(table.current().number, truncate=False)
    history.summarise_growth(table).show()


@command("show", "table", "--version", *RESULT_OPTIONS)
def _show(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Print or export the current or an earlier version of a table."""
    _output_result(_get_table(warehouse, args).read(args.version), args)


@command("changes", "table", "--since", *RESULT_OPTIONS)
def _changes(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Print or export a table's inserted and deleted rows since an earlier version."""
    table = _get_table(warehouse, args)
    _output_result(
        history.read_change_feed(table, table.version(args.since), table.current()),
        args,
    )


@command("rollback", "table", "--to")
def _rollback(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Roll back a table to an earlier version."""
    restored = _get_table(warehouse, args).rollback(args.to)
    if args.table in GOLD_TABLES:
        warehouse.repoint_gold(args.table)
    print(
        f"{args.table}: version {restored.number} restores version {args.to}, with {restored.total_rows:,} rows"
    )


@command("compact", "table")
def _compact(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Compact a table's small data files."""
    print(
        f"{args.table}: {len(compaction.compact(_get_table(warehouse, args)))} partitions rewritten"
    )
    if args.table in GOLD_TABLES:
        warehouse.repoint_gold(args.table)


@command("expire", "table", "--keep", "--output")
def _expire(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Expire a table's old versions, and list the unreferenced folders."""
    table = _get_table(warehouse, args)
    expiry = table.expire(args.keep)
    print(f"{args.table}: the oldest readable version is {expiry.oldest_readable}")
    reclaimable = table.reclaimable()
    folders = reclaimable.collect()
    for folder in folders:
        print(
            f"reclaimable: {folder.folder} ({folder.rows:,} rows, {folder.bytes:,} bytes)"
        )
    print(
        f"nothing was freed; removing the listed folders frees {sum(folder.bytes for folder in folders):,} bytes"
    )
    if args.output:
        reclaimable.write.parquet(args.output)
    for folder in table.uncommitted():
        print(f"never committed: {folder}")


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    window = args.report_window
    warehouse = Warehouse(
        spark,
        args.warehouse,
        args.database,
        report_window=window,
        merge_gold=args.merge_gold,
    )
    stored_limits = warehouse.limits
    warehouse.limits = TripLimits(
        args.max_fare or stored_limits.max_fare,
        args.max_distance or stored_limits.max_distance,
    )
    return warehouse


def _open_landing_folder(
    warehouse: Warehouse, args: argparse.Namespace
) -> LandingFolder:
    return LandingFolder(warehouse.spark, args.landing)


def _get_table(warehouse: Warehouse, args: argparse.Namespace) -> VersionedTable:
    return (
        warehouse.gold(args.table)
        if args.table in GOLD_TABLES
        else getattr(warehouse, args.table)
    )


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=32)


def _print_loads(layer: str, loads: Iterable[LoadResult]) -> None:
    for load in loads:
        counts = f"{load.rows_read:,} rows read, {load.rows_added:,} added, {load.versions} versions"
        print(f"{layer}: {load.source_file} {load.outcome} ({counts})")


def _print_gold(row_counts: dict[str, int]) -> None:
    for name, row_count in row_counts.items():
        print(f"gold: {name} holds {row_count:,} rows")


def _print_test_results(results: ColumnTestResults) -> int:
    print(
        f"tests: {len(results.failures) - len(results.failed)} passed, {len(results.failed)} failed"
    )
    return int(not results.passed)


def _print_run_report(report: runs.RunReport) -> int:
    _print_loads("bronze", report.bronze)
    _print_loads("silver", report.silver)
    _print_gold(report.gold)
    return max(
        _print_test_results(report.tests) if report.tests else 0,
        _print_errors(report.problems),
    )


def _print_errors(errors: Sequence[Exception]) -> int:
    for error in errors:
        print(f"refused: {error}", file=sys.stderr)
    return 2 if errors else 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripstrata", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    parser.add_argument(
        "--database",
        help="catalog database for the views; by default named after the root folder",
    )
    parser.add_argument(
        "--report-window",
        nargs=2,
        type=date.fromisoformat,
        metavar="YYYY-MM-DD",
        help="first and last date of the daily reports from now on",
    )
    parser.add_argument(
        "--max-fare", type=float, help="highest fare of a clean trip from now on"
    )
    parser.add_argument(
        "--max-distance", type=float, help="most miles of a clean trip from now on"
    )
    parser.add_argument(
        "--merge-gold",
        action=argparse.BooleanOptionalAction,
        help="from now on, update gold from changed months alone",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        return args.handler(_open_warehouse(spark or build_session(), args), args) or 0
    except HANDLED_ERRORS as error:
        return _print_errors([error])
