"""Load spreadsheets, project stock and publish reports. A failed job exits with its error."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from stocktide.plans.loading.audit import summarize_audit
from stocktide.plans.loading.database import INPUT_SOURCES, publish_tables
from stocktide.plans.loading.ingest import SKIPPED_FILES, ingest_folder, ingest_staged
from stocktide.plans.loading.refresh import refresh_from_folder
from stocktide.plans.reports import stock, summary
from stocktide.plans.stock.projection import StockPlan
from stocktide.session import build_session
from stocktide.sources.database import Database
from stocktide.sources.store import TableStore
from stocktide.sources.tables import ALIASES, EXCLUSIONS, read_tables
from stocktide.specs import ORDERS, PRODUCTS, SHIPMENTS, choose_tables
from stocktide.streaming.intake import watch_workbooks

QUERY_PACKAGES = (
    "plans.loading",
    "plans.stock",
    "plans.reports",
    "plans.quality",
    "plans.orders",
    "plans.learning",
    "streaming",
    "plans.steps",
)
STOCK_REPORTS = {
    "xlsx": stock.publish_stock_workbook,
    "csv": stock.publish_formatted_report,
    "parquet": stock.save_projection,
}


def get_module_queries(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a ``queries`` module, keyed by name."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every ``query(spark, data_dir)`` function in the library, keyed by name."""
    modules = (
        import_module(f"stocktide.{package}.queries") for package in QUERY_PACKAGES
    )
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite a store's tables from an xlsx workbook or a folder of workbooks."""
    tables = ingest_folder(
        TableStore(spark, args.store), args.path, args.only, args.allow_empty
    )
    tables.read(SKIPPED_FILES).show(truncate=False)
    summarize_audit(tables).show()


def _ingest_staged(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite a store's tables from the rows staged by `watch`."""
    summarize_audit(
        ingest_staged(TableStore(spark, args.store), args.only, args.allow_empty)
    ).show()


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite a store's tables from scanned sheets."""
    summarize_audit(
        refresh_from_folder(TableStore(spark, args.store), args.data_dir, args.only)
    ).show()


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the database tables with a store's tables in a single transaction."""
    publish_tables(
        TableStore(spark, args.store).snapshot(),
        Database.from_session(spark),
        args.only,
        args.table_prefix,
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage workbooks as they arrive in a drop folder."""
    watch_workbooks(
        args.folder, TableStore(spark, args.store), args.every
    ).awaitTermination()


def _project(spark: SparkSession, args: argparse.Namespace) -> None:
    """Project stock from a store or the database and publish a report stamped with the run time."""
    lookup_dfs = read_tables(spark, args.lists, ALIASES, EXCLUSIONS)
    plan_options = {"as_of": args.run_time.date(), "days": args.days}
    if args.store:
        plan = StockPlan.from_snapshot(
            TableStore(spark, args.store).snapshot(), *lookup_dfs, **plan_options
        )
    else:
        database = Database.from_session(spark)
        partition_columns = {
            source.table: source.split_by for source in INPUT_SOURCES.values()
        }
        table_names = (ORDERS.name, SHIPMENTS.name, PRODUCTS.name)
        input_dfs = (
            database.read(spark, args.table_prefix + name, partition_columns[name])
            for name in table_names
        )
        plan = StockPlan(*input_dfs, *lookup_dfs, **plan_options)
    STOCK_REPORTS[args.format](plan, TableStore(spark, args.reports), args.run_time)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a table or view, stamped with the run time, converting its date columns to the date type."""
    if args.database and not args.key:
        raise SystemExit(
            "--database needs --key, by which the read is split among connections"
        )
    if args.store:
        summary.create_summary_view(TableStore(spark, args.store).snapshot())
    df = (
        Database.from_session(spark).read(spark, args.view, args.key)
        if args.database
        else spark.table(args.view)
    )
    report_store = TableStore(spark, args.reports)
    if args.format == "xlsx":
        sort_columns = [args.key or df.columns[0]]
        summary.export_summary_workbooks(
            df, report_store, args.run_time, sort_columns, args.date_columns, args.view
        )
    else:
        summary.export_summary(
            df, report_store, args.run_time, args.date_columns, args.view
        )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one query on a data folder, and show or save its result."""
    query = discover_queries()[args.query]
    supported_options = {
        "as_of" if name == "rules" else name
        for name in inspect.signature(query).parameters
    }
    options = {"target": args.target} if args.target else {}
    run_time = args.run_time or datetime.now()
    if "run_time" in supported_options:
        options["run_time"] = run_time
    elif "as_of" in supported_options or args.run_time:
        options["as_of"] = run_time.date()
    if not options.keys() <= supported_options:
        raise SystemExit(
            f"{args.query} takes no {' or '.join(options.keys() - supported_options)}"
        )
    result_df = query(spark, args.data_dir, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("stocktide", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries that `run` knows.")

    def add_command(
        name: str, job: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    ingest = add_command("ingest", _ingest, "path", "store")
    staged = add_command("ingest-staged", _ingest_staged, "store")
    refresh = add_command("refresh", _refresh, "data_dir", "store")
    publish = add_command("publish", _publish, "store")
    for command in (ingest, staged, refresh, publish):
        command.add_argument(
            "--only", type=choose_tables, default="all", help="one table's name, or all"
        )
    for command in (ingest, staged):
        command.add_argument(
            "--allow-empty",
            action="store_true",
            help="empty the tables if no workbook is usable",
        )

    watch = add_command("watch", _watch, "folder", "store")
    watch.add_argument(
        "--every",
        help="keep watching at an interval such as '1 minute'; default: catch up and end",
    )

    project = add_command("project", _project, "reports")
    project.add_argument(
        "--lists",
        required=True,
        help="the data folder with the alias and exclusion lists",
    )
    project.add_argument(
        "--days",
        type=int,
        default=180,
        help="days to project beyond the first of the month",
    )
    project.add_argument("--format", choices=STOCK_REPORTS, default="xlsx")
    for command in (publish, project):
        command.add_argument(
            "--table-prefix",
            default="",
            help="what precedes a table's name in the database",
        )

    export = add_command("export", _export, "view", "reports")
    export.add_argument("--date-columns", nargs="*", default=summary.SUMMARY_DATES)
    export.add_argument("--format", choices=("csv", "xlsx"), default="csv")
    export.add_argument(
        "--key",
        help="a unique number column that sorts workbooks and splits a database read",
    )

    for command in (project, export):
        source = command.add_mutually_exclusive_group(required=command is project)
        source.add_argument("--store", help="read the tables of this store")
        source.add_argument(
            "--database",
            action="store_true",
            help="read the database of spark.stocktide.jdbc.*",
        )
        command.add_argument(
            "--run-time",
            type=datetime.fromisoformat,
            default=datetime.now(),
            help="default: now",
        )

    run = add_command("run", _run)
    run.add_argument("query", choices=discover_queries(), metavar="query")
    run.add_argument("data_dir")
    run.add_argument("--target", help="the store for a query that writes tables")
    run.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="for a query that depends on it; default: now",
    )
    run.add_argument("--output", help="a new folder for the result, as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:32}{query.__doc__.splitlines()[0]}")
    else:
        logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
        logging.getLogger("stocktide").setLevel(logging.INFO)
        args.job(SparkSession.getActiveSession() or build_session(), args)
