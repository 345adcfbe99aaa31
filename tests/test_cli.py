"""Tests for the CLI, run in the shared test SparkSession."""

import pytest

from tallyhouse import cli
from tests.builders import make_archive, make_workbook
from tests.compare import rows


def test_list_describes_every_job(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions.keys()
        == cli.available_jobs().keys()
        >= {"property_clean", "sales_report"}
    )


def test_run_writes_parquet_output(spark, small_dir, tmp_path):
    cli.main(
        ["run", "best_selling_names", small_dir, "--output", str(tmp_path / "best")]
    )
    assert spark.read.parquet(str(tmp_path / "best")).count() == 3


def test_run_rejects_unknown_job():
    with pytest.raises(SystemExit):
        cli.main(["run", "no_such_job", "anywhere"])


def test_clean_properties(spark, tmp_path):
    (tmp_path / "north.csv").write_text("header\n1,A\nbad,B\n")
    options = ["--location", str(tmp_path / "db"), "--quarantine"]
    cli.main(["clean-properties", str(tmp_path), "from_command_line", *options])
    assert rows(spark.table("from_command_line.sales_clean").select("uniqueid")) == [
        (1,)
    ]
    assert rows(spark.table("from_command_line.load_problems").select("raw_value")) == [
        ("bad",)
    ]


def test_sales_report(spark, tmp_path):
    workbook = make_workbook([["order_id", "total_price"], [1, 10], [2, 20]])
    (tmp_path / "till.zip").write_bytes(make_archive({"till.xlsx": workbook}))
    cli.main(["sales-report", str(tmp_path), str(tmp_path / "out")])
    report = spark.read.parquet(str(tmp_path / "out" / "sales_report"))
    assert rows(report.filter("section = 'order_value'")) == [
        ("order_value", "all", 1, 15.0)
    ]
