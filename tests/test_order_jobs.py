"""Tests for the order jobs and their output tables, using hand-computed expected results."""

from decimal import Decimal

import pytest

from tallyhouse.plans.orders import capacity, cleaning, menu, quality, queries, report
from tallyhouse.plans.orders.queries_sql import SALES_REPORT
from tallyhouse.plans.orders.refresh import DailySales
from tests.builders import make_dataframe, make_order_line
from tests.compare import assert_matches_sql, connect_duckdb, rows


def test_report_aggregates_across_years_and_ranks_peaks(spark):
    sales = [
        (1, "2021-01-01 12:05:00", "alpha", 2, 20),
        (1, "2021-01-01 12:05:00", "beta", 3, 36),
        (2, "2021-01-02 19:30:00", "gamma", 4, 32),
        (5, "2021-04-02 13:00:00", "alpha", 2, 20),
        (8, "2022-01-07 09:59:59", None, 1, 12),
    ]
    lines = [
        make_order_line(
            order_id,
            ordered_at,
            pizza_name=name,
            quantity=quantity,
            total_price=Decimal(price),
        )
        for order_id, ordered_at, name, quantity, price in sales
    ]
    report_rows = (
        report.build_report(make_dataframe(spark, "order_lines", lines))
        .orderBy("position")
        .collect()
    )

    def get_section(name):
        return [(row.label, row.value) for row in report_rows if row.section == name]

    assert get_section("lines_month") == [("January", 4), ("April", 1)]
    assert get_section("lines_hour") == [("12", 2), ("9", 1), ("13", 1), ("19", 1)]
    assert get_section("units_friday_hour") == [("12", 5), ("13", 2), ("9", 1)]
    assert get_section("peak_units") == [("1-2", 9), ("3-4", 3)]
    assert get_section("best_name") == [("alpha", 4), ("gamma", 4), ("beta", 3)]
    assert get_section("order_value") == [("all", 15)]
    assert get_section("month_average") == [
        ("April", 20),
        ("January", pytest.approx(100 / 3)),
    ]


def test_sales_job_writes_profile_and_report(spark, small_dir, tmp_path):
    upload_dir = queries.upload_folder(spark, small_dir)
    output_dir = tmp_path / "output"
    spark.range(3).write.parquet(str(output_dir / report.REPORT_TABLE))
    report_df = report.run_sales_job(spark, upload_dir, str(output_dir))

    lines_df = queries.order_workbook_load(spark, small_dir)
    lines_df.write.parquet(str(tmp_path / "order_lines.parquet"))
    assert_matches_sql(report_df, SALES_REPORT, tmp_path)
    assert rows(spark.read.parquet(str(output_dir / report.REPORT_TABLE))) == rows(
        report_df
    )
    assert spark.read.parquet(str(output_dir / report.PREVIEW_TABLE)).count() == 5
    profile_df = spark.read.parquet(str(output_dir / report.PROFILE_TABLE))
    assert [row.row_count for row in profile_df.collect()] == [lines_df.count()] * 8


def test_validation_splits_lines_into_valid_and_quarantined(spark, database):
    lines = [
        make_order_line(1),
        make_order_line(2),
        make_order_line(2),
        make_order_line(3, quantity=0, shop_id=None),
        make_order_line(4, pizza_id="new"),
    ]
    menu_df = make_dataframe(
        spark, "pizza_menu", [{"pizza_id": "plain_m", "unit_price": Decimal(10)}]
    )
    quality.validate_lines(
        make_dataframe(spark, "order_lines", lines), menu_df, database
    )
    valid_df = spark.table(f"{database}.{quality.SOUND_TABLE}")
    assert rows(valid_df) == rows(make_dataframe(spark, "order_lines", lines[:1]))
    quarantined_df = spark.table(f"{database}.{quality.QUARANTINE_TABLE}")
    assert rows(quarantined_df.select("line_id", "rules")) == [
        (2, ["repeated_line"]),
        (2, ["repeated_line"]),
        (3, ["missing_value", "bad_quantity", "price_mismatch"]),
        (4, ["unknown_pizza"]),
    ]


def test_daily_sales_refresh_is_idempotent(spark, tmp_path):
    initial_lines = [
        make_order_line(1, "2024-03-01 12:00:00"),
        make_order_line(2, "2024-03-02 12:00:00"),
    ]
    late_lines = [
        make_order_line(3, "2024-03-02 13:00:00", order_id=2),
        make_order_line(4, "2024-04-01 12:00:00"),
    ]
    for load_no, lines in [(0, initial_lines), (1, late_lines), (1, late_lines)]:
        daily_sales = DailySales(spark, str(tmp_path))
        daily_sales.add_load(make_dataframe(spark, "order_lines", lines), load_no)
    assert [row[2:] for row in rows(daily_sales.read())] == [
        (1, 1, 10, "kept"),
        (1, 2, 20, "restated"),
        (1, 1, 10, "added"),
    ]


def test_seat_occupancy_spans_midnight_and_ends_after_one_hour(spark):
    lines = [
        make_order_line(1, "2024-03-31 23:30:00", quantity=57),
        make_order_line(2, "2024-04-01 00:29:59"),
        make_order_line(3, "2024-04-01 00:30:00", quantity=5),
    ]
    peaks_df = capacity.seating_peaks(make_dataframe(spark, "order_lines", lines))
    assert [row[2:] for row in rows(peaks_df)] == [(1, 57, 15, 0), (2, 58, 16, 1)]


@pytest.mark.parametrize("data", ["awkward_dir", "large_dir"])
def test_approx_order_counts_are_within_five_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact_counts = connect_duckdb(data_dir).sql("""
        SELECT date_trunc('month', order_date)::DATE AS month, pizza_category, count(*),
               count(DISTINCT order_id)
        FROM order_lines WHERE order_id IS NOT NULL AND month IS NOT NULL AND pizza_category NOTNULL
        GROUP BY CUBE (month, pizza_category)""")
    expected = {
        row[:3]: pytest.approx(row[3], rel=0.05, abs=2)
        for row in exact_counts.fetchall()
    }
    actual = queries.approx_monthly_orders(spark, data_dir).collect()
    assert (
        len(actual) == len(expected) and {row[:3]: row[3] for row in actual} == expected
    )


def test_fuzzy_id_match_requires_unique_closest_entry(spark):
    menu_items = [
        {"pizza_id": pizza_id} for pizza_id in ("lantern_red_s", "lantern_red_m")
    ]
    expected = dict.fromkeys(
        ["latern_red_s", " Lántern_Red_S", "lantern-red_s"], "lantern_red_s"
    )
    expected |= dict.fromkeys(["lantern_red_", "lantern_red_x", "ltern_red_s"])
    lines_df = make_dataframe(
        spark,
        "order_lines",
        [make_order_line(1, pizza_id=raw_id) for raw_id in expected],
    )
    matches_df = quality.off_menu_ids(
        lines_df, make_dataframe(spark, "pizza_menu", menu_items)
    )
    assert dict(matches_df.select("pizza_id", "menu_id").collect()) == expected


def test_phone_order_match_tolerates_transpositions_separators_and_two_edits(
    spark, table, tmp_path
):
    # These misspellings are synthetic.
    misspelled_ids = [
        "latnern_red_l",
        "\tLántern - red l ",
        "ltern_red_l",
        "latnern_rde_l",
        "latxnern_red_l",
    ]
    expected = dict.fromkeys(misspelled_ids, "lantern_red_l") | {
        "lantern_reds_": "lantern_red_s"
    }
    expected |= dict.fromkeys(
        ["lantern_red", "latnern_red_x", "tern_red_l", "", "call back " * 99]
    )
    lines_df = table(
        "pizza_id string, quantity long", [(raw_id, 1) for raw_id in expected]
    )
    lines_df.write.parquet(str(tmp_path / "phone_order_lines.parquet"))
    menu_df = table("pizza_id string", [("lantern_red_s",), ("lantern_red_l",)])
    menu_df.write.parquet(str(tmp_path / "pizza_menu.parquet"))
    matches_df = queries.phone_order_matches(spark, str(tmp_path))
    assert dict(matches_df.select("pizza_id", "menu_id").collect()) == expected


def test_cleaning_repairs_lines_from_order_and_menu_data(spark, database):
    lines = [
        make_order_line(
            1, "2024-03-01 noon", shop_id=None, quantity=2**62, total_price=None
        ),
        make_order_line(
            2, order_id=1, shop_id=7, pizza_id="PLAN_M", quantity=3, total_price=None
        ),
        *[
            make_order_line(
                3, order_id=None, shop_id=None, pizza_id="", pizza_name="Own"
            )
        ]
        * 2,
    ]
    menu_df = make_dataframe(
        spark, "pizza_menu", [{"pizza_id": "plain_m", "unit_price": Decimal("9.50")}]
    )
    result = cleaning.run_cleaning(
        make_dataframe(spark, "order_lines", lines), menu_df, database
    )
    columns = ["line_id", "shop_id", "order_time", "total_price", "copies", "repaired"]
    assert rows(result.lines.select(columns)) == [
        (1, 7, "12:00:00", None, 1, ["shop_id", "order_time"]),
        (2, 7, "12:00:00", Decimal("28.50"), 1, ["pizza_id", "total_price"]),
        (3, None, "12:00:00", 10, 2, ["pizza_id"]),
    ]
    incomplete_columns = {name for name, count in result.gaps.collect() if count}
    assert incomplete_columns == {"order_id", "shop_id", "pizza_id", "total_price"}


def test_rollup_counts_distinct_orders_at_every_level(spark):
    lines = [
        make_order_line(1),
        make_order_line(2, order_id=1, pizza_id="plain_l", quantity=2),
    ]
    lines.append(make_order_line(3, pizza_id="plain_l"))
    rollup_df = menu.category_rollup(make_dataframe(spark, "order_lines", lines))
    columns = ["pizza_category", "pizza_name", "pizza_id", "units", "revenue", "orders"]
    assert rows(rollup_df.select(columns)) == [
        (None, None, None, 4, 30, 2),
        ("Classic", None, None, 4, 30, 2),
        ("Classic", "Plain", None, 4, 30, 2),
        ("Classic", "Plain", "plain_l", 3, 20, 2),
        ("Classic", "Plain", "plain_m", 1, 10, 1),
    ]
