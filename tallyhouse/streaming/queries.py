"""Streaming job entry points. Each streams all available rows of a data folder table, then stops.

Checkpoints and tables are kept in scratch storage. To resume a job later or run it continuously,
instantiate its class with a persistent folder.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.tables import load_table, stream_table
from tallyhouse.sources.workspace import new_scratch_path
from tallyhouse.streaming import boards, lines
from tallyhouse.streaming.base import TableStream
from tallyhouse.streaming.property import CleanSalesStream, RawSalesStream


def stream_property_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV files as they arrive, enforcing the primary key across batches and restarts."""
    return _run_stream_job(RawSalesStream, spark, data_dir, "property_files")


def stream_property_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the clean property table from the change stream."""
    job = CleanSalesStream(spark, new_scratch_path(spark, "stream"))
    job.seed(load_table(spark, data_dir, "property_sales"))
    return job.drain(stream_table(spark, data_dir, "property_changes"))


def stream_workbook_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest zipped workbooks, skip duplicate uploads, and maintain daily totals."""
    return _run_stream_job(
        lines.WorkbookIntakeStream, spark, data_dir, "order_archives"
    )


def stream_order_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent and corrected order lines, keeping the latest version of each."""
    return _run_stream_job(lines.CurrentLinesStream, spark, data_dir, "order_lines")


def stream_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order totals from lines that arrive at different times."""
    return _run_stream_job(lines.OrderTotalsStream, spark, data_dir, "order_lines")


def stream_hourly_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain pizza counts per shop and clock hour."""
    return _run_stream_job(boards.HourlyUnitsStream, spark, data_dir, "order_lines")


def stream_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain monthly order counts, units, revenue and average order value."""
    return _run_stream_job(boards.MonthlySummaryStream, spark, data_dir, "order_lines")


def stream_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a leaderboard of the top three sellers in each sliding seven-day window."""
    return _run_stream_job(boards.BestSellersStream, spark, data_dir, "order_lines")


def stream_rush_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect rush periods, which are sessions of closely spaced orders in one shop."""
    return _run_stream_job(boards.RushPeriodsStream, spark, data_dir, "order_lines")


def _run_stream_job(
    job: type[TableStream], spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    return job(spark, new_scratch_path(spark, "stream")).drain(
        stream_table(spark, data_dir, table)
    )
