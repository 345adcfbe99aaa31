"""Command-line interface. See ``python -m tallyhouse --help``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import queries as model_queries
from tallyhouse.plans.orders import queries as order_queries
from tallyhouse.plans.orders import steps as order_steps
from tallyhouse.plans.orders.report import run_sales_job
from tallyhouse.plans.property import queries as property_queries
from tallyhouse.plans.property import steps as property_steps
from tallyhouse.plans.property.cleaning import run_property_job
from tallyhouse.plans.property.loading import quarantine_rejects
from tallyhouse.session import get_session
from tallyhouse.sources.catalog import ensure_database, snapshot_table
from tallyhouse.sources.workspace import temporary_results
from tallyhouse.streaming import queries as stream_queries

Job = Callable[[SparkSession, str], DataFrame]

_JOB_MODULES = (
    property_queries,
    property_steps,
    order_queries,
    order_steps,
    stream_queries,
    model_queries,
)


def available_jobs() -> dict[str, Job]:
    """Return all built-in jobs, keyed by function name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    with temporary_results():
        args.command(args)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse")
    parser.add_argument("--cores", type=int, help="run locally on this many cores")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    clean_parser = add_command("clean-properties", _clean_properties)
    clean_parser.add_argument("folder", help="the folder of CSV files")
    clean_parser.add_argument(
        "database", help="the database for the raw, working and clean tables"
    )
    clean_parser.add_argument(
        "--location", help="the database's folder, if it has to be created"
    )
    clean_parser.add_argument(
        "--quarantine", action="store_true", help="also store what the load skips"
    )

    report_parser = add_command("sales-report", _sales_report)
    report_parser.add_argument("folder", help="the folder of workbooks and ZIP files")
    report_parser.add_argument(
        "output", help="the folder for the lines, their profile and the report"
    )

    run_parser = add_command("run", _run)
    run_parser.add_argument(
        "job", choices=available_jobs(), metavar="job", help="a name from 'list'"
    )
    run_parser.add_argument("data_dir", help="the folder of input tables")
    run_parser.add_argument(
        "--output", help="a new Parquet folder to write to instead of a preview"
    )

    add_command("list", _list)
    return parser


def _clean_properties(args: argparse.Namespace) -> None:
    """Load CSV files of property sales and clean them."""
    spark = get_session(args.cores)
    database = ensure_database(spark, args.database, args.location)
    run_property_job(spark, args.folder, database)
    if args.quarantine:
        problems_df = quarantine_rejects(spark, args.folder, database)
        snapshot_table(problems_df, f"{database}.load_problems")


def _sales_report(args: argparse.Namespace) -> None:
    """Load workbooks of order lines, profile them and write the sales report."""
    run_sales_job(get_session(args.cores), args.folder, args.output)


def _run(args: argparse.Namespace) -> None:
    """Run a ready-made job on a folder of Parquet tables."""
    result_df = available_jobs()[args.job](get_session(args.cores), args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _list(args: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    for name, job in available_jobs().items():
        print(f"{name:31}{inspect.getdoc(job).splitlines()[0]}")
