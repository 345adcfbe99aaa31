"""Load uploaded workbooks, standalone or zipped, into a typed table of order lines."""

import dataclasses
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower, when, zeroifnull

from tallyhouse.plans.orders.measures import line_count, revenue, units
from tallyhouse.sources.archives import as_uploads, unpack
from tallyhouse.sources.catalog import route_to_tables, snapshot_table
from tallyhouse.sources.folders import read_files
from tallyhouse.sources.workbooks import (
    read_sheet_cells,
    read_sheet_rows,
    with_typed_columns,
    extract_workbooks,
)

log = logging.getLogger(__name__)

LINES_TABLE = "order_lines"
UNREADABLE_TABLE = "unreadable_uploads"
WORKBOOKS_TABLE = "loaded_workbooks"
FILES_TABLE = "uploaded_files"
MEMBERS_TABLE = "archive_members"
CELLS_TABLE = "workbook_cells"

# Expected schema of a point-of-sale workbook: column name to cell type.
WORKBOOK_COLUMNS = {
    "order_id": "bigint",
    "order_date": "date",
    "order_time": "time",
    "pizza_id": "string",
    "pizza_name": "string",
    "pizza_category": "string",
    "quantity": "bigint",
    "total_price": "decimal(18,2)",
}
LINE_COLUMNS = ["archive_id", "member", "sheet_row", *WORKBOOK_COLUMNS]
ORIGIN_COLUMNS = ["archive_id", "archive_name", "member"]
UNREADABLE_COLUMNS = [*ORIGIN_COLUMNS, "problem", "reason"]


@dataclasses.dataclass(frozen=True)
class LoadResult:
    """The saved order lines, their source workbooks and the unreadable uploads."""

    lines: DataFrame
    workbooks: DataFrame
    unreadable: DataFrame


def as_archives(uploads: DataFrame) -> DataFrame:
    """Convert order_archives rows to the schema used for ZIP files read from a folder."""
    return uploads.select(
        "archive_id", "archive_name", col("zip_bytes").alias("content")
    )


def read_workbooks(workbooks: DataFrame) -> DataFrame:
    """Read each workbook's first sheet as typed rows, setting ``problem`` if it cannot be read.

    row_type is 'data' for order lines. Each readable workbook also yields one 'header' row.
    """
    return with_typed_columns(read_sheet_rows(workbooks), WORKBOOK_COLUMNS).withColumn(
        "problem", _classify_read_error()
    )


def load_order_table(spark: SparkSession, folder: str, database: str) -> LoadResult:
    """Overwrite the order lines table from a folder of workbooks and ZIP files.

    archive_name is the line's source file. member is the workbook's path within the archive, or the
    file name for a standalone workbook. Unreadable archives and workbooks do not fail the load;
    they are written to a separate table with the reason.
    """
    return _load(read_files(spark, folder, "zip", "xlsx"), database)


def load_upload_folder(spark: SparkSession, folder: str, database: str) -> DataFrame:
    """Load the folder as :func:`load_order_table` does, then save and return a per-file report.

    kind is 'archive', 'workbook' or 'other', based on the file extension. status is 'ok', 'ignored'
    or 'unreadable' (with a reason). Counts and sums cover the workbook itself, or all workbooks in
    an archive.
    """
    files = read_files(spark, folder)
    loaded = _load(files, database)
    is_file_error = col("member").isNull() | _has_extension(".xlsx", "archive_name")
    summaries = [
        loaded.workbooks.groupBy("archive_name").agg(count("*").alias("workbooks")),
        loaded.unreadable.groupBy("archive_name").agg(
            count("member").alias("bad_workbooks"),
            F.min(when(is_file_error, col("reason"))).alias("reason"),
        ),
        loaded.lines.groupBy("archive_name").agg(line_count(), units(), revenue()),
    ]
    report = files.select("file_name", col("length").alias("size_bytes"))
    for summary in summaries:
        by_file = summary.withColumnRenamed("archive_name", "file_name")
        report = report.join(by_file, "file_name", "left")
    kind = when(_has_extension(".zip"), "archive").when(
        _has_extension(".xlsx"), "workbook"
    )
    status = when(kind.isNull(), "ignored").when(
        col("reason").isNotNull(), "unreadable"
    )
    metric_columns = ("workbooks", "bad_workbooks", "line_count", "units", "revenue")
    report = report.select(
        "file_name",
        "size_bytes",
        kind.otherwise("other").alias("kind"),
        status.otherwise("ok").alias("status"),
        "reason",
        *[zeroifnull(name).alias(name) for name in metric_columns],
    )
    return snapshot_table(report, f"{database}.{FILES_TABLE}")


def load_cell_table(
    archives: DataFrame, database: str, sheet: int | str | None = None
) -> DataFrame:
    """Overwrite the cell table with the typed cells of all zipped workbooks, and return its rows.

    ``sheet`` is a name or a zero-based index; by default all sheets are read.
    """
    parsed = read_sheet_cells(extract_workbooks(archives), sheet)
    cell_columns = parsed.drop("archive_name", "member", "reason").columns
    cells, unreadable = route_to_tables(
        parsed.withColumn("problem", _classify_read_error()),
        f"{database}.sheet_cells",
        when(col("problem").isNull(), CELLS_TABLE).otherwise(UNREADABLE_TABLE),
        {CELLS_TABLE: cell_columns, UNREADABLE_TABLE: UNREADABLE_COLUMNS},
    )
    _warn_if_unreadable(unreadable, database)
    return cells


def extract_members(archives: DataFrame, database: str) -> DataFrame:
    """Save each member's bytes with its archive and path, and return sizes and checksums.

    Contents are written to a table, so a malicious member path cannot cause path traversal.
    """
    members = snapshot_table(unpack(archives), f"{database}.{MEMBERS_TABLE}")
    manifest = members.filter(col("sha256").isNotNull() | (col("status") != "ok"))
    return manifest.select(
        "archive_id", "member_no", "member", "size_bytes", "sha256", "status"
    )


def _load(files: DataFrame, database: str) -> LoadResult:
    zipped = extract_workbooks(as_uploads(files.filter(_has_extension(".zip"))))
    standalone = as_uploads(files.filter(_has_extension(".xlsx"))).withColumn(
        "member", col("archive_name")
    )
    row_type = col("row_type")
    route = when(row_type == "data", LINES_TABLE).when(
        row_type == "header", WORKBOOKS_TABLE
    )
    tables = route_to_tables(
        read_workbooks(zipped.unionByName(standalone, allowMissingColumns=True)),
        f"{database}.workbook_rows",
        route.otherwise(UNREADABLE_TABLE),
        {
            LINES_TABLE: [*LINE_COLUMNS, "archive_name"],
            WORKBOOKS_TABLE: ORIGIN_COLUMNS,
            UNREADABLE_TABLE: UNREADABLE_COLUMNS,
        },
    )
    _warn_if_unreadable(tables[-1], database)
    return LoadResult(*tables)


def _has_extension(extension: str, column: str = "file_name") -> Column:
    return lower(column).endswith(extension)


def _classify_read_error() -> Column:
    archive_error = when(col("member").isNull(), "unreadable_archive")
    return archive_error.when(col("reason").isNotNull(), "unreadable_workbook")


def _warn_if_unreadable(unreadable: DataFrame, database: str) -> None:
    if skipped := unreadable.count():
        log.warning(
            "%d uploads are unreadable; see %s.%s", skipped, database, UNREADABLE_TABLE
        )
