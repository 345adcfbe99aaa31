"""Tests for streaming jobs with out-of-order micro-batches and failures between commits."""

import contextlib
import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.tables import load_table, stream_table
from tallyhouse.streaming import boards, lines, queries_sql
from tallyhouse.streaming.property import CleanSalesStream, RawSalesStream
from tests import awkward
from tests.builders import (
    DEFAULT_RECEIVED_AT,
    make_arrow_table,
    make_change,
    make_dataframe,
    make_order_line,
    make_sale,
)
from tests.compare import assert_matches_sql, rows


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Run a job one batch at a time, injecting a failure after each commit of the last batch."""
    original_publish = Location.publish_text

    def publish_then_fail(location, text):
        original_publish(location, text)
        raise InterruptedError("stopped on purpose")

    def run_batches(job_type, table_name, batches, seed=None):
        input_dir = tmp_path / f"{table_name}.parquet"
        input_dir.mkdir()

        def resume_job():
            job = job_type(spark, str(tmp_path / "job"))
            if seed is not None:
                job.seed(seed)
            job.drain(stream_table(spark, str(tmp_path), table_name))
            return job

        for batch_number, batch in enumerate(batches, 1):
            pq.write_table(
                make_arrow_table(table_name, batch),
                input_dir / f"{batch_number}.parquet",
            )
            if batch_number < len(batches):
                resume_job()
        monkeypatch.setattr(Location, "publish_text", publish_then_fail)
        for _ in range(4):
            with contextlib.suppress(StreamingQueryException):
                return resume_job()
        return resume_job()

    return run_batches


def split_into_two_batches(table_name):
    records = awkward.generate_tables()[table_name]
    return [records[::2], records[1::2]]


@pytest.mark.parametrize(
    ("job_type", "table", "sql"),
    [
        (RawSalesStream, "property_files", queries_sql.STREAM_PROPERTY_LOAD),
        (lines.CurrentLinesStream, "order_lines", queries_sql.STREAM_ORDER_DEDUPE),
        (lines.OrderTotalsStream, "order_lines", queries_sql.STREAM_ORDER_TOTALS),
        (boards.HourlyUnitsStream, "order_lines", queries_sql.STREAM_HOURLY_UNITS),
        (
            boards.MonthlySummaryStream,
            "order_lines",
            queries_sql.STREAM_MONTHLY_SUMMARY,
        ),
        (boards.BestSellersStream, "order_lines", queries_sql.STREAM_BEST_SELLERS),
        (boards.RushPeriodsStream, "order_lines", queries_sql.STREAM_RUSH_PERIODS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_interrupted_stream_matches_batch_result(
    feed, awkward_dir, job_type, table, sql
):
    assert_matches_sql(
        feed(job_type, table, split_into_two_batches(table)).result(), sql, awkward_dir
    )


def test_clean_sales_stream_handles_out_of_order_changes(spark, feed, awkward_dir):
    raw_df = load_table(spark, awkward_dir, "property_sales")
    job = feed(
        CleanSalesStream,
        "property_changes",
        split_into_two_batches("property_changes"),
        seed=raw_df,
    )
    assert_matches_sql(job.result(), queries_sql.STREAM_PROPERTY_CLEAN, awkward_dir)


def test_redelivered_archive_is_deduplicated(feed):
    job = feed(
        lines.WorkbookIntakeStream,
        "order_archives",
        split_into_two_batches("order_archives"),
    )
    assert rows(job.result()) == [
        (datetime.date(2024, 1, 1), 2, 4, 15),
        (datetime.date(2024, 1, 2), 2, 4, 15),
        (datetime.date(2024, 2, 10), 1, 2, 7.5),
    ]
    assert job.lines.read().count() == 5
    assert rows(job.unreadable.read().select("archive_id")) == [(2,), (4,)]


def test_late_line_merges_rush_periods_across_month_boundary(feed):
    month_end_lines = [
        make_order_line(n, f"2024-01-31 23:{50 + n}:00") for n in range(6)
    ]
    month_start_lines = [
        make_order_line(10 + n, f"2024-02-01 00:{15 + n}:00") for n in range(5)
    ]
    earlier_lines = [
        make_order_line(20 + n, f"2024-01-05 12:0{n}:00") for n in range(5)
    ]
    late_lines = [make_order_line(30, "2024-02-01 00:05:00", order_id=5)]
    job = feed(
        boards.RushPeriodsStream,
        "order_lines",
        [month_end_lines + month_start_lines + earlier_lines, [], late_lines],
    )
    assert [
        (str(start), str(end), *counts) for _, start, end, *counts in rows(job.result())
    ] == [
        ("2024-01-05 12:00:00", "2024-01-05 12:04:00", 5, 5),
        ("2024-01-31 23:50:00", "2024-02-01 00:19:00", 11, 12),
    ]


def make_csv_file_record(file_id, ids):
    text = "header" + "".join(f"\n{uniqueid},A" for uniqueid in ids)
    return {
        "file_id": file_id,
        "file_name": "a.csv",
        "received_at": DEFAULT_RECEIVED_AT,
        "csv_text": text,
    }


MANY_LINES = [
    make_order_line(n, f"2024-03-{n // 10 + 1:02} 12:0{n % 10}:00") for n in range(300)
]
LATE_LINE = [make_order_line(999, "2024-03-02 12:15:00", order_id=7)]


@pytest.mark.parametrize(
    ("job_type", "table", "many", "one"),
    [
        (lines.CurrentLinesStream, "order_lines", MANY_LINES, LATE_LINE),
        (lines.OrderTotalsStream, "order_lines", MANY_LINES, LATE_LINE),
        (boards.RushPeriodsStream, "order_lines", MANY_LINES, LATE_LINE),
        (
            RawSalesStream,
            "property_files",
            [make_csv_file_record(2, range(300))],
            [make_csv_file_record(1, [7])],
        ),
        (
            CleanSalesStream,
            "property_changes",
            None,
            [make_change(1, make_sale(7, "elsewhere"))],
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_single_row_batch_has_bounded_write_amplification(
    spark, tmp_path, job_type, table, many, one
):
    def count_written_rows():
        return sum(
            pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
        )

    job = job_type(spark, str(tmp_path))
    if many is None:
        job.seed(
            make_dataframe(
                spark, "property_sales", [make_sale(n, f"P{n}") for n in range(300)]
            )
        )
    else:
        job.apply(make_dataframe(spark, table, many), 0)
    initial_count = count_written_rows()
    job.apply(make_dataframe(spark, table, one), 1)
    assert initial_count >= 300 and 1 <= count_written_rows() - initial_count <= 5
