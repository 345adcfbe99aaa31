"""Tests for the physical plan properties that determine how the main jobs scale."""

import re

import pytest

from tallyhouse.cli import available_jobs
from tallyhouse.operators import joins


@pytest.fixture
def plan(spark, small_dir, capsys):
    def explain(job_name):
        available_jobs()[job_name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan_text, node_name):
    """Return the detail block of each physical plan node with the given name."""
    return re.findall(
        rf"^\(\d+\) {node_name}\b.*?\n\n", plan_text, re.MULTILINE | re.DOTALL
    )


@pytest.mark.parametrize(
    "job", ["clean_sales", "sales_report", "accepted_records", "order_profile"]
)
def test_plan_has_no_python_udfs_or_cross_joins(plan, job):
    assert not re.search(
        "Python|InArrow|InPandas|CartesianProduct|NestedLoop", plan(job)
    )


def test_cleaning_prunes_duplicates_before_shuffle_and_avoids_per_parcel_window(plan):
    plan_text = plan("clean_sales")
    assert any("Partial" in node for node in steps(plan_text, "WindowGroupLimit"))
    (window,) = steps(plan_text, "Window")
    assert re.search(r"windowspecdefinition\([^)]*saleprice", window)


def test_csv_records_are_parsed_once_and_shuffled_once(plan):
    plan_text = plan("accepted_records")
    assert plan_text.count("regexp_extract_all(concat(,, _record") == 1
    assert len(steps(plan_text, "Exchange")) == 1


def test_address_fill_on_large_table_sorts_only_required_donor_rows(plan, monkeypatch):
    monkeypatch.setattr(joins, "is_small", lambda df, rows: False)
    plan_text = plan("address_fill")
    assert any("min(isnotnull" in node for node in steps(plan_text, "HashAggregate"))
    assert all(
        "struct(_donor" in node
        for node in steps(plan_text, "SortAggregate")
        if "min" in node
    )


def test_cleaning_checks_read_from_materialized_summary(plan):
    assert "property_sales" not in plan("property_cleaning_checks")


def test_scan_uses_column_pruning_and_predicate_pushdown(plan):
    (scan,) = steps(plan("kitchen_peak_load"), "Scan parquet")
    assert "GreaterThan(quantity,0)" in scan
    assert (
        "struct<shop_id:bigint,order_date:date,order_time:string,quantity:bigint>"
        in scan
    )


@pytest.mark.parametrize("job", ["order_lines_preview", "best_selling_names"])
def test_top_k_avoids_global_sort(plan, job):
    plan_text = plan(job)
    assert (
        steps(plan_text, "TakeOrderedAndProject")
        and "rangepartitioning" not in plan_text
    )
