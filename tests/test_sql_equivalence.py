"""Tests that every job expressible in SQL matches its reference query."""

import pytest

from tallyhouse.cli import available_jobs
from tallyhouse.plans.orders import queries_sql as order_sql
from tallyhouse.plans.orders import steps_sql as order_steps_sql
from tallyhouse.plans.property import queries_sql as property_sql
from tallyhouse.plans.property import steps_sql as property_steps_sql
from tallyhouse.streaming import queries_sql as stream_sql
from tests.compare import assert_matches_sql

JOBS = available_jobs()
SQL_STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (
        property_sql,
        property_steps_sql,
        order_sql,
        order_steps_sql,
        stream_sql,
    )
    for name in JOBS
    if hasattr(module, name.upper())
}

# Jobs whose query plan depends on table or group size.
SIZE_DEPENDENT_JOBS = """
    address_fill address_fill_candidates city_price_summary daily_sales_late_refresh duplicate_sales
    frequent_baskets menu_performance multi_parcel_deeds near_duplicate_sales numbered_sales
    order_id_gaps order_line_validation order_profile order_value_quartiles owner_name_typos
    owner_networks parcel_deed_groups parcel_sale_history property_append_new property_clean
    property_cleaning_checks sale_date_repair sale_price_outliers sibling_address_pairs
    stream_property_clean arrival_delays column_dependencies order_clean sale_version_history
""".split()
# The subset whose large-table plans are checked on every test run.
CORE_JOBS = """
    address_fill duplicate_sales order_profile property_clean property_cleaning_checks
    sibling_address_pairs
""".split()


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_edge_cases(spark, awkward_dir, name):
    assert_matches_sql(
        JOBS[name](spark, awkward_dir), SQL_STATEMENTS[name], awkward_dir
    )


@pytest.mark.parametrize(
    "name",
    [
        pytest.param(n, marks=() if n in CORE_JOBS else pytest.mark.thorough)
        for n in SIZE_DEPENDENT_JOBS
    ],
)
def test_matches_sql_with_large_table_plans(spark, awkward_dir, as_if_huge, name):
    assert_matches_sql(
        JOBS[name](spark, awkward_dir), SQL_STATEMENTS[name], awkward_dir
    )


@pytest.mark.thorough
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_sample_tables(spark, medium_dir, name):
    assert_matches_sql(JOBS[name](spark, medium_dir), SQL_STATEMENTS[name], medium_dir)


@pytest.mark.thorough
@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_tables(spark, empty_dir, name):
    result_df = JOBS[name](spark, empty_dir)
    if name in SQL_STATEMENTS:
        assert_matches_sql(result_df, SQL_STATEMENTS[name], empty_dir)
    elif name == "archives_to_sales_report":
        assert_matches_sql(result_df, order_sql.SALES_REPORT, empty_dir)
    else:
        assert result_df.isEmpty() or "column_name" in result_df.columns
