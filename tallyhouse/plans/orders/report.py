"""The sales report: busy periods, peak volume, best and worst sellers, order value and seating.

The report is a long-format table of section, label, position and value. Each group of sections
comes from one small aggregate, which reads only the columns that it needs.
"""

import functools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, replace, row_number, when

from tallyhouse.functions.columns import inline_rows
from tallyhouse.functions.numbers import total
from tallyhouse.operators.aggregates import avg_order_value
from tallyhouse.operators.profiling import table_profile
from tallyhouse.plans.orders.demand import month_summary
from tallyhouse.plans.orders.loading import WORKBOOK_COLUMNS, load_order_table
from tallyhouse.plans.orders.measures import line_count, units, with_calendar
from tallyhouse.plans.orders.menu import top_and_bottom_sellers
from tallyhouse.plans.orders.quality import preview
from tallyhouse.sources.catalog import database_at, snapshot_table

REPORT_TABLE = "sales_report"
PROFILE_TABLE = "profile"
PREVIEW_TABLE = "first_rows"

# Rank ranges that define the first and second peak, with hours ranked by units sold.
_PEAK_RANK_PAIRS = ((1, 2), (3, 4))

_MONTH_SECTIONS = {
    "month_orders": "orders",
    "month_units": "total_quantity",
    "month_revenue": "total_price",
    "month_average": "avg_order_value",
}


def build_report(lines_df: DataFrame) -> DataFrame:
    """Build all report sections, excluding null labels and aggregating across years."""
    counts_df = _build_count_sections(lines_df)
    section_dfs = [
        counts_df,
        _build_peak_sections(counts_df),
        _build_seller_sections(lines_df),
        _build_month_sections(lines_df),
        _build_order_value_section(lines_df),
    ]
    value = col("value").cast("double")
    return functools.reduce(
        DataFrame.union,
        (df.select("section", "label", "position", value) for df in section_dfs),
    )


def run_sales_job(
    spark: SparkSession, archive_folder: str, output_folder: str
) -> DataFrame:
    """Load zipped workbooks, profile them and write the report, overwriting any existing output."""
    database = database_at(spark, output_folder)
    loaded_df = load_order_table(spark, archive_folder, database).lines
    lines_df = loaded_df.select(*WORKBOOK_COLUMNS)
    snapshot_table(preview(loaded_df), f"{database}.{PREVIEW_TABLE}")
    snapshot_table(table_profile(lines_df), f"{database}.{PROFILE_TABLE}")
    return snapshot_table(build_report(lines_df), f"{database}.{REPORT_TABLE}")


def _build_count_sections(lines_df: DataFrame) -> DataFrame:
    """Build the sections that count lines or units per label, ranked by descending value."""
    hour = col("order_hour")
    section_specs = {
        "lines_month": (col("month"), "line_count"),
        "lines_weekday": (col("weekday"), "line_count"),
        "lines_hour": (hour, "line_count"),
        "lines_quantity": (col("quantity"), "line_count"),
        "units_hour": (hour, "units"),
        "units_friday_hour": (when(col("weekday") == "Friday", hour), "units"),
        "units_category": (col("pizza_category"), "units"),
    }
    section_rows = [
        {"section": section, "label": label.cast("string"), "value": col(measure)}
        for section, (label, measure) in section_specs.items()
    ]
    counts_df = (
        with_calendar(lines_df)
        .groupBy("month", "weekday", hour, "quantity", "pizza_category")
        .agg(line_count(), units())
        .select(inline_rows(section_rows))
        .dropna(subset="label")
        .groupBy("section", "label")
        .agg(F.sum("value").alias("value"))
    )
    # The window sorts only the aggregated report rows, one per label.
    numeric_label = when(
        col("section").rlike("_(hour|quantity)$"), col("label").try_cast("long")
    )
    rank_window = Window.partitionBy("section").orderBy(
        desc("value"), numeric_label, "label"
    )
    return counts_df.withColumn("position", row_number().over(rank_window))


def _build_peak_sections(counts_df: DataFrame) -> DataFrame:
    peak_rows = [
        {
            "section": "peak_units",
            "label": f"{min_rank}-{max_rank}",
            "position": position,
            "value": total(
                when(col("position").between(min_rank, max_rank), col("value"))
            ),
        }
        for position, (min_rank, max_rank) in enumerate(_PEAK_RANK_PAIRS, 1)
    ]
    return counts_df.filter(col("section") == "units_hour").agg(inline_rows(peak_rows))


def _build_seller_sections(lines_df: DataFrame) -> DataFrame:
    section = replace("grouped_by", lit("pizza"), "side")
    return top_and_bottom_sellers(lines_df).withColumns(
        {"section": section, "value": col("units")}
    )


def _build_month_sections(lines_df: DataFrame) -> DataFrame:
    section_rows = [
        {
            "section": section,
            "label": col("month"),
            "value": col(measure).cast("double"),
        }
        for section, measure in _MONTH_SECTIONS.items()
    ]
    position = row_number().over(Window.partitionBy("section").orderBy("label"))
    return (
        month_summary(lines_df)
        .select(inline_rows(section_rows))
        .withColumn("position", position)
    )


def _build_order_value_section(lines_df: DataFrame) -> DataFrame:
    value = col("avg_order_value")
    row = {"section": "order_value", "label": "all", "position": 1, "value": value}
    return avg_order_value(lines_df, "total_price", "order_id").select(
        inline_rows([row])
    )
