"""Entry points for the order jobs. Each takes a SparkSession and the input table directory.

Jobs write their tables to scratch space. To keep the output, call the underlying function with
your own database or folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit

from tallyhouse.operators import profiling
from tallyhouse.operators.duplicates import count_row_occurrences
from tallyhouse.operators.timelines import missing_ranges
from tallyhouse.plans.orders import (
    capacity,
    cleaning,
    demand,
    loading,
    menu,
    quality,
    report,
)
from tallyhouse.plans.orders.measures import with_calendar
from tallyhouse.plans.orders.refresh import DailySales
from tallyhouse.sources import workbooks
from tallyhouse.sources.catalog import scratch_database, snapshot_table
from tallyhouse.sources.folders import write_files
from tallyhouse.sources.tables import load_table
from tallyhouse.sources.workspace import new_scratch_path


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw point-of-sale order lines."""
    return load_table(spark, data_dir, "order_lines")


def uploaded_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded ZIP files, one per row."""
    return loading.as_archives(load_table(spark, data_dir, "order_archives"))


def upload_folder(spark: SparkSession, data_dir: str) -> str:
    """Export the order_archives table to a scratch folder of ZIP files and return its path."""
    folder = new_scratch_path(spark, "uploads")
    name = format_string("%d.zip", "archive_id")
    return write_files(
        uploaded_archives(spark, data_dir), f"{folder}/files", name, "content"
    )


def order_workbook_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the uploads and load all their workbooks into one table of order lines."""
    folder = upload_folder(spark, data_dir)
    loaded = loading.load_order_table(spark, folder, scratch_database(spark))
    return loaded.lines.select(*loading.LINE_COLUMNS)


def workbook_sheets_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save every sheet of every workbook as typed cells with their column headers."""
    return loading.load_cell_table(
        uploaded_archives(spark, data_dir), scratch_database(spark)
    )


def archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and save all members of the uploaded archives, and return a manifest."""
    return loading.extract_members(
        uploaded_archives(spark, data_dir), scratch_database(spark)
    )


def workbook_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema across all workbooks and report conflicts between files."""
    workbook_files = workbooks.extract_workbooks(uploaded_archives(spark, data_dir))
    return workbooks.infer_columns(workbooks.read_sheet_rows(workbook_files))


def archives_to_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline: load the zipped workbooks, profile them and save the sales report."""
    output = new_scratch_path(spark, "sales-report")
    return report.run_sales_job(spark, upload_folder(spark, data_dir), output)


def sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report that answers the five sales questions."""
    return report.build_report(order_lines(spark, data_dir))


def order_lines_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the first five order lines."""
    return quality.preview(order_lines(spark, data_dir))


def order_lines_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate identical lines and count the occurrences of each."""
    return count_row_occurrences(order_lines(spark, data_dir))


def order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the order lines: types, missing values, duplicate rows and exact statistics."""
    return profiling.table_profile(order_lines(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every column as a cheap initial profile."""
    return profiling.approx_cardinality(order_lines(spark, data_dir))


def order_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the lines against basic rules and the menu, and quarantine invalid rows."""
    lines = order_lines(spark, data_dir)
    pizzas = load_table(spark, data_dir, "pizza_menu")
    return quality.validate_lines(lines, pizzas, scratch_database(spark))


def pizza_id_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match misspelled pizza ids to the menu so they are not reported as worst sellers."""
    pizzas = load_table(spark, data_dir, "pizza_menu")
    return quality.off_menu_ids(order_lines(spark, data_dir), pizzas)


def phone_order_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match manually entered pizza ids from phone orders to the menu."""
    lines = load_table(spark, data_dir, "phone_order_lines")
    pizzas = load_table(spark, data_dir, "pizza_menu")
    return quality.off_menu_ids(lines, pizzas, quality.typed_menu_matches)


def order_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the latest row per line, with nulls and labels repaired from its order and the menu."""
    lines = order_lines(spark, data_dir)
    pizzas = load_table(spark, data_dir, "pizza_menu")
    return cleaning.run_cleaning(lines, pizzas, scratch_database(spark)).lines


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize row counts and ingestion delay by shop and arrival hour."""
    return quality.delays_by_hour(order_lines(spark, data_dir))


def order_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ranges of missing order ids, which indicate lost exports."""
    return missing_ranges(order_lines(spark, data_dir), "order_id")


def order_calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the lines with their year, month name, weekday name and hour."""
    name = f"{scratch_database(spark)}.calendar_lines"
    return snapshot_table(with_calendar(order_lines(spark, data_dir)), name)


def busiest_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank months, weekdays and hours by line count."""
    return demand.period_ranking(order_lines(spark, data_dir))


def units_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold by weekday and hour, with each weekday's peak hours."""
    return demand.weekday_hours(order_lines(spark, data_dir))


def average_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average order value using both the maximum order id and the distinct order count."""
    return demand.order_value_averages(order_lines(spark, data_dir))


def monthly_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders, units, revenue and average order value for each month of the year."""
    return demand.month_summary(order_lines(spark, data_dir))


def order_value_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order value quartiles per calendar month."""
    return demand.order_value_spread(order_lines(spark, data_dir))


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily sales per shop, with a moving average and year-to-date revenue."""
    return demand.daily_trend(order_lines(spark, data_dir))


def daily_sales_late_refresh(
    spark: SparkSession, data_dir: str, first_load_until: str = "2024-07-01 00:00:00"
) -> DataFrame:
    """Build daily shop totals from an initial load, then incrementally apply later arrivals."""
    lines = order_lines(spark, data_dir)
    before_cutoff = col("received_at") < lit(first_load_until).cast("timestamp_ntz")
    sales = DailySales(spark, new_scratch_path(spark, "daily-sales"))
    sales.add_load(lines.filter(before_cutoff), load_no=0)
    sales.add_load(lines.filter(~before_cutoff), load_no=1)
    return sales.read()


def approx_monthly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save daily HLL sketches and merge them to estimate distinct orders at every cube level."""
    name = f"{scratch_database(spark)}.daily_order_sketches"
    sketches = snapshot_table(
        demand.daily_order_sketches(order_lines(spark, data_dir)), name
    )
    return demand.estimate_order_counts(sketches)


def best_and_worst_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three best and three worst selling pizzas, by name and by id."""
    return menu.top_and_bottom_sellers(order_lines(spark, data_dir))


def shop_month_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three sellers per shop and month, with their rank in the previous month."""
    return menu.monthly_top_sellers(order_lines(spark, data_dir))


def menu_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the whole menu by revenue, including unsold pizzas and off-menu ids."""
    pizzas = load_table(spark, data_dir, "pizza_menu")
    return menu.revenue_ranking(order_lines(spark, data_dir), pizzas)


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up units, revenue and orders by category, name and id, with subtotals."""
    return menu.category_rollup(order_lines(spark, data_dir))


def pizza_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of pizzas that are ordered together, with their confidence and lift."""
    return menu.pair_cooccurrence(order_lines(spark, data_dir))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of pizzas as candidates for bundles."""
    return menu.bundle_candidates(order_lines(spark, data_dir))


def party_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize party sizes and their seat utilization at four-seat tables."""
    return capacity.summarize_party_sizes(order_lines(spark, data_dir))


def seat_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each shop's daily peak demand for seats and tables."""
    return capacity.seating_peaks(order_lines(spark, data_dir))


def kitchen_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest 60-minute sliding window per shop and month."""
    return capacity.kitchen_peaks(order_lines(spark, data_dir))
