"""Builders for small input tables, workbooks and archives. All data is synthetic."""

import datetime
import io
import zipfile
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.plans.property.schema import RAW_SCHEMA

_ID = pa.int64()
_TEXT = pa.string()
_MONEY = pa.decimal128(18, 2)
_RECEIVED_AT_FIELD = ("received_at", pa.timestamp("us"))
_PIZZA_FIELDS = [("pizza_id", _TEXT), ("pizza_name", _TEXT), ("pizza_category", _TEXT)]
_SALE_FIELDS = list(to_arrow_schema(RAW_SCHEMA))

SCHEMAS = {
    "property_sales": _SALE_FIELDS,
    "property_changes": [
        ("change_id", _ID),
        _RECEIVED_AT_FIELD,
        ("withdrawn", pa.bool_()),
        *_SALE_FIELDS,
    ],
    "property_files": [
        ("file_id", _ID),
        ("file_name", _TEXT),
        _RECEIVED_AT_FIELD,
        ("csv_text", _TEXT),
    ],
    "order_lines": [
        ("line_id", _ID),
        ("order_id", _ID),
        ("shop_id", _ID),
        ("order_date", pa.date32()),
        ("order_time", _TEXT),
        *_PIZZA_FIELDS,
        ("quantity", _ID),
        ("total_price", _MONEY),
        _RECEIVED_AT_FIELD,
    ],
    "order_archives": [
        ("archive_id", _ID),
        ("archive_name", _TEXT),
        _RECEIVED_AT_FIELD,
        ("zip_bytes", pa.binary()),
    ],
    "pizza_menu": [*_PIZZA_FIELDS, ("pizza_size", _TEXT), ("unit_price", _MONEY)],
    "phone_order_lines": [("entry_id", _ID), ("pizza_id", _TEXT), ("quantity", _ID)],
}

DEFAULT_RECEIVED_AT = datetime.datetime(2024, 7, 1, 12)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name]))


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Like :func:`make_arrow_table`, but return a Spark DataFrame."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write each table to ``folder`` as a Parquet file and return the directory path."""
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), folder / f"{table_name}.parquet"
        )
    return str(folder)


def make_sale(uniqueid: int, parcelid: str = "A", **overrides: object) -> dict:
    """Build a raw sale record. Records built with the defaults are duplicates of the same sale."""
    defaults = {
        "propertyaddress": "1 OAK ST, ALTON",
        "saledate": "March 7, 2019",
        "saleprice": 1000,
    }
    return {"uniqueid": uniqueid, "parcelid": parcelid, **defaults, **overrides}


def make_change(change_id: int, new_state: dict, withdrawn: bool = False) -> dict:
    return {
        "change_id": change_id,
        "received_at": DEFAULT_RECEIVED_AT,
        "withdrawn": withdrawn,
        **new_state,
    }


def make_order_line(
    line_id: int, ordered_at: str = "2024-03-01 12:00:00", **overrides: object
) -> dict:
    """Build an order line, by default a separate order for one pizza at shop 1."""
    date, time = ordered_at.split(" ")
    return {
        "line_id": line_id,
        "order_id": line_id,
        "shop_id": 1,
        "order_date": datetime.date.fromisoformat(date),
        "order_time": time,
        "pizza_id": "plain_m",
        "pizza_name": "Plain",
        "pizza_category": "Classic",
        "quantity": 1,
        "total_price": Decimal("10.00"),
        "received_at": DEFAULT_RECEIVED_AT,
        **overrides,
    }


def make_archive(
    members: dict[str, bytes | str], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(zipfile.ZipInfo(name), content, compression)
    return buffer.getvalue()


_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

# Styles in make_workbook(): 1 date, 2 time, 3 custom datetime, 4 custom time, 5 custom number.
_STYLES_XML = f"""<styleSheet {_SPREADSHEET_XMLNS}><numFmts>
<numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd hh:mm"/>
<numFmt numFmtId="165" formatCode="[h]:mm"/>
<numFmt numFmtId="166" formatCode="[Red]0.00 &quot;days&quot;"/></numFmts><cellXfs>
{"".join(f'<xf numFmtId="{n}"/>' for n in (0, 14, 21, 164, 165, 166))}</cellXfs></styleSheet>"""


def make_styled_cell(style: int, number: float) -> tuple[str, str]:
    return f's="{style}"', f"<v>{number}</v>"


def make_workbook(
    rows: list[list] | str, shared_strings: tuple[str, ...] = (), date1904: bool = False
) -> bytes:
    """Build an XLSX workbook with ``rows`` in its first worksheet, which is stored as sheet2.xml.

    Each cell is None (skipped), a string, a number, or a tuple of XML attributes and XML content.
    """
    rows_xml = (
        rows
        if isinstance(rows, str)
        else "".join(map(_make_row_xml, range(1, len(rows) + 1), rows))
    )
    return make_archive(
        {
            "_rels/.rels": _make_relationships_xml(
                book=("officeDocument", "xl/workbook.xml")
            ),
            "xl/workbook.xml": f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}">'
            f'<workbookPr date1904="{str(date1904).lower()}"/><sheets>'
            '<sheet name="Orders" sheetId="2" r:id="b"/><sheet name="Draft" sheetId="1" r:id="a"/>'
            "</sheets></workbook>",
            "xl/_rels/workbook.xml.rels": _make_relationships_xml(
                a=("worksheet", "worksheets/sheet1.xml"),
                b=("worksheet", "/xl/worksheets/sheet2.xml"),
                c=("styles", "styles.xml"),
                d=("sharedStrings", "strings.xml"),
            ),
            "xl/styles.xml": _STYLES_XML,
            "xl/strings.xml": f"<sst {_SPREADSHEET_XMLNS}>{''.join(f'<si>{s}</si>' for s in shared_strings)}</sst>",
            "xl/worksheets/sheet1.xml": _make_sheet_xml(
                _make_row_xml(1, ["order_id"]) + _make_row_xml(2, [999])
            ),
            "xl/worksheets/sheet2.xml": _make_sheet_xml(rows_xml),
        }
    )


def _make_sheet_xml(rows_xml: str) -> str:
    return (
        f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
    )


def _make_row_xml(number: int, values: list) -> str:
    cells = []
    for column_letter, value in zip("ABCDEFGHIJKLMNOP", values):
        if isinstance(value, str):
            value = 't="inlineStr"', f"<is><t>{escape(value)}</t></is>"
        if value is not None:
            attributes, content = (
                value if isinstance(value, tuple) else ("", f"<v>{value}</v>")
            )
            cells.append(f'<c r="{column_letter}{number}" {attributes}>{content}</c>')
    return f'<row r="{number}">{"".join(cells)}</row>'


def _make_relationships_xml(**targets: tuple[str, str]) -> str:
    relationships = (
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{path}"/>'
        for rel_id, (rel_type, path) in targets.items()
    )
    return f"<Relationships>{''.join(relationships)}</Relationships>"
