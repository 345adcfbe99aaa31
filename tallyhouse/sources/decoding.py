"""Decoders that run in Python workers: ZIP extraction and XLSX cell parsing.

Cells are returned as raw strings tagged with a kind. Casting and further processing happen in
Spark. The module is pickled by value, so executors do not need this package installed.
"""

import datetime
import hashlib
import io
import lzma
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import IO
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCH_ROWS = 10_000
_BATCH_BYTES = 2**26
# Limits on the decoded output buffered in memory while a file is being validated.
HELD_BYTES = 2**28
HELD_CELLS = 2**20

# Exceptions the standard library raises for corrupt, encrypted or truncated ZIP and XML content.
_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# Built-in XLSX number format IDs for dates and for time-only values.
_DATE_FORMATS = {*range(14, 18), 22, *range(27, 32), 36, *range(50, 59)}
_TIME_FORMATS = {*range(18, 22), *range(32, 36), *range(45, 48)}
# Literal text, colour codes and locale codes in a custom number format.
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]|general|am/pm')
# Cell kind by XLSX cell type: formula string, boolean and ISO 8601 date.
_OTHER_KINDS = {"str": "text", "b": "boolean", "d": "iso_date"}
_ISO_TIME = re.compile(r"T?([01][0-9]|2[0-3])(:[0-5][0-9]){1,2}(\.[0-9]+)?Z?")
_ESCAPE = re.compile(r"_x(00[0-9A-Fa-f]{2})_")


def expand_files(
    files_df: DataFrame,
    decode: Callable[[bytes | None], Iterable[tuple]],
    fields_ddl: str,
) -> DataFrame:
    """Decode each row's ``content`` into rows of schema ``fields_ddl``, keeping other columns."""
    passthrough_fields = [field for field in files_df.schema if field.name != "content"]
    schema = StructType(passthrough_fields + StructType.fromDDL(fields_ddl).fields)
    row_type = pa.struct(to_arrow_schema(schema))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for index, content in enumerate(batch["content"]):
                metadata = tuple(
                    batch[field.name][index].as_py() for field in passthrough_fields
                )
                for row in decode(content.as_py()):
                    rows.append(metadata + row)
                    size += sum(len(value) for value in row if isinstance(value, bytes))
                    if len(rows) >= _BATCH_ROWS or size >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return files_df.mapInArrow(decode_batches, schema)


MEMBER_FIELDS = (
    "member_no int, member string, content binary, status string, size_bytes bigint, "
    "chunk_no int, sha256 string, reason string"
)


def unzip(content: bytes | None, wanted: str, chunk_bytes: int) -> Iterator[tuple]:
    """Yield chunks of the members whose path matches the regex ``wanted``.

    An empty or unreadable archive yields a single status row instead.
    """

    def iter_chunks() -> Iterator[tuple]:
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = [info for info in archive.infolist() if not info.is_dir()]
        if not members:
            yield 0, None, None, "empty", None, None, None, None
        for member_no, info in enumerate(members, 1):
            is_match = re.fullmatch(wanted, info.filename)
            # Non-matching members are read only to verify their checksums.
            size = chunk_bytes if is_match else 2**20
            for chunk_no, chunk, digest in _read_chunks(archive, info, size):
                if is_match:
                    yield member_no, info.filename, chunk, "ok", info.file_size, chunk_no, digest, None

    rows, error = _try_read_rows(
        iter_chunks, lambda row: len(row[2] or b""), HELD_BYTES
    )
    yield from (
        [(0, None, None, "unreadable", None, None, None, error)] if error else rows
    )


def _read_chunks(
    archive: zipfile.ZipFile, info: zipfile.ZipInfo, size: int
) -> Iterator[tuple]:
    """Yield a member in numbered chunks, with the whole member's SHA-256 on the last chunk."""
    last_chunk_no = max(info.file_size - 1, 0) // size
    digest = hashlib.sha256()
    with archive.open(info) as member:
        for chunk_no in range(last_chunk_no + 1):
            chunk = member.read(size)
            if len(chunk) != min(size, info.file_size - chunk_no * size):
                raise EOFError(f"{info.filename} is shorter than its archive says")
            digest.update(chunk)
            yield chunk_no, chunk, (
                digest.hexdigest() if chunk_no == last_chunk_no else None
            )


def _try_read_rows(
    read_rows: Callable[[], Iterator[tuple]], weight: Callable[[tuple], int], limit: int
) -> tuple[Iterable[tuple], str | None]:
    """Validate a whole file and return ``(rows, None)``, or ``([], error)`` if it is unreadable.

    Rows are buffered in memory up to a total weight of ``limit``. Larger files are read twice.
    """
    buffered_rows, total_weight = [], 0
    try:
        for row in read_rows():
            total_weight += weight(row)
            if total_weight <= limit:
                buffered_rows.append(row)
    except _DAMAGE as error:
        return [], f"{type(error).__name__}: {error}"
    return buffered_rows if total_weight <= limit else read_rows(), None


SHEET_FIELDS = (
    "row_type string, sheet_row int, date1904 boolean, "
    "cells map<string, struct<kind: string, value: string>>, reason string"
)


def named_rows(content: bytes | None, sheet: int | str) -> Iterator[tuple]:
    """Yield a sheet's 'header' row followed by its 'data' rows, or a single 'unreadable' row.

    Cells are keyed by the header text in the first row. Duplicate headers use the first column.
    """
    rows, error = _try_read_rows(
        lambda: _rows(content, sheet), lambda row: len(row[-1]), HELD_CELLS
    )
    if error:
        yield "unreadable", None, None, None, error
    headers = None
    for *_, row_no, date1904, cells in rows:
        if headers is None:
            text_cells = [
                (value, col) for col, (kind, value) in cells.items() if kind == "text"
            ]
            headers = dict(reversed(text_cells))
            yield "header", row_no, date1904, [
                (name, ("header", name)) for name in headers
            ], None
        else:
            named_cells = [
                (name, cells[col]) for name, col in headers.items() if col in cells
            ]
            yield "data", row_no, date1904, named_cells, None
    if headers is None and not error:
        yield "header", None, None, [], None


CELL_FIELDS = (
    "sheet_no int, sheet_name string, sheet_row int, date1904 boolean, "
    "cells array<struct<column_no: int, header: string, kind: string, value: string>>, "
    "reason string"
)


def placed_rows(content: bytes | None, sheet: int | str | None) -> Iterator[tuple]:
    """Yield data rows with each cell's column number and row 1 header, or a single error row."""
    rows, error = _try_read_rows(
        lambda: _rows(content, sheet), lambda row: len(row[-1]), HELD_CELLS
    )
    if error:
        yield None, None, None, None, None, error
    headers = {}
    for sheet_no, sheet_name, row_no, date1904, cells in rows:
        if row_no == 1:
            headers = {
                (sheet_no, col): text
                for col, (kind, text) in cells.items()
                if kind == "text"
            }
        else:
            row_cells = [
                (col, headers.get((sheet_no, col)), *cell)
                for col, cell in cells.items()
            ]
            yield sheet_no, sheet_name, row_no, date1904, row_cells, None


def _rows(content: bytes | None, sheet: int | str | None) -> Iterator[tuple]:
    """Yield the non-empty rows of ``sheet`` (a name or 0-based index), or of all sheets if None."""
    package = zipfile.ZipFile(io.BytesIO(content))
    workbook_path = _read_relationships(package, "")["officeDocument"]
    workbook = _parse_xml(package, workbook_path)
    rels = _read_relationships(package, workbook_path)
    date1904 = any(
        p.get("date1904") in ("1", "true") for p in workbook.iterfind("{*}workbookPr")
    )
    sheets = [
        {_local_name(k): v for k, v in entry.items()}
        for entry in workbook.iterfind("{*}sheets/{*}sheet")
    ]
    selected = [
        (i, entry)
        for i, entry in enumerate(sheets)
        if sheet in (None, i, entry.get("name"))
    ]
    if not selected:
        raise LookupError("There is no such sheet")
    strings = [
        _extract_text(item) for item in _parse_xml(package, rels.get("sharedStrings"))
    ]
    kind_by_style = _classify_number_formats(_parse_xml(package, rels.get("styles")))

    for sheet_index, entry in selected:
        row_no = 0
        for row in _iter_row_elements(package.open(rels[entry["id"]])):
            row_no = int(row.get("r", row_no + 1))
            if not 0 < row_no < 2**31:
                raise ValueError(f"No sheet has a row {row_no}")
            if cells := dict(_cells(row, strings, kind_by_style)):
                yield sheet_index + 1, entry.get("name"), row_no, date1904, cells


def _iter_row_elements(sheet: IO[bytes]) -> Iterator[ElementTree.Element]:
    """Parse a sheet incrementally, releasing each row element after it is yielded."""
    builder = ElementTree.TreeBuilder()
    tree = builder.start("tree", {})
    parser = ElementTree.XMLParser(target=builder)
    while chunk := sheet.read(2**18):
        parser.feed(chunk)
        for rows in tree.iterfind("*/{*}sheetData"):
            yield from rows[:-1]
            del rows[:-1]
    builder.end("tree")
    parser.close()
    yield from tree.iterfind("*/{*}sheetData/*")


def _cells(
    row: ElementTree.Element, strings: list[str], kind_by_style: dict
) -> Iterator[tuple]:
    """Yield the non-empty cells of a row as ``(column number, (kind, value))``."""
    namespace = row.tag.removesuffix("row")
    column_no = 0
    for cell in row:
        letters = cell.get("r", "").rstrip("0123456789")
        column_no = _column_number(letters) if letters else column_no + 1
        cell_type = cell.get("t", "n")
        value = cell.findtext(namespace + "v")
        if cell_type == "n":
            kind = kind_by_style.get(cell.get("s", "0"), "number")
        elif cell_type == "s":
            kind = "text"
            value = value and strings[int(value)]
        elif cell_type == "inlineStr":
            kind = "text"
            value = "".join(map(_extract_text, cell.findall(namespace + "is")))
        elif cell_type == "d" and value and _ISO_TIME.fullmatch(value):
            kind = "time"
            value = str(_day_fraction(datetime.time.fromisoformat(value)))
        else:
            kind = _OTHER_KINDS.get(cell_type, "error")
        if value:
            yield column_no, (kind, value)


def _day_fraction(time: datetime.time) -> float:
    return (
        time.hour + (time.minute + (time.second + time.microsecond / 1e6) / 60) / 60
    ) / 24


def _column_number(letters: str) -> int:
    if len(letters) > 3:
        raise ValueError(f"No sheet has a column {letters}")
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _extract_text(item: ElementTree.Element) -> str:
    """Extract plain or rich text, skipping phonetic hints and decoding ``_x000D_`` escapes."""
    parts = [part for part in item if not part.tag.endswith("rPh")]
    text = "".join(
        e.text or "" for part in parts for e in part.iter() if _local_name(e.tag) == "t"
    )
    return _ESCAPE.sub(lambda match: chr(int(match[1], 16)), text)


def _classify_number_formats(styles: ElementTree.Element) -> dict[str, str]:
    """Map the index of each style with a date or time number format to 'date' or 'time'."""
    custom_formats = {
        int(f.attrib["numFmtId"]): f for f in styles.iterfind("{*}numFmts/{*}numFmt")
    }
    kind_by_style = {}
    for index, style in enumerate(styles.iterfind("{*}cellXfs/{*}xf")):
        format_id = int(style.get("numFmtId", 0))
        is_date = format_id in _DATE_FORMATS
        is_time = format_id in _TIME_FORMATS
        if format_id in custom_formats:
            code = _FORMAT_LITERALS.sub(
                "", custom_formats[format_id].get("formatCode", "").lower()
            )
            is_time = "h" in code or "s" in code
            is_date = "y" in code or "d" in code or ("m" in code and not is_time)
        if is_date or is_time:
            kind_by_style[str(index)] = "date" if is_date else "time"
    return kind_by_style


def _read_relationships(package: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the target paths of the relationships of ``part``, keyed by both ID and type."""
    directory, name = posixpath.split(part)
    rels = {}
    for rel in _parse_xml(package, posixpath.join(directory, "_rels", f"{name}.rels")):
        path = posixpath.normpath(
            posixpath.join(directory, rel.attrib["Target"])
        ).lstrip("/")
        rels[rel.attrib["Id"]] = rels[posixpath.basename(rel.attrib["Type"])] = path
    return rels


def _parse_xml(package: zipfile.ZipFile, path: str | None) -> ElementTree.Element:
    if path is None:
        return ElementTree.Element("absent")
    return ElementTree.parse(package.open(path)).getroot()


def _local_name(name: str) -> str:
    return name.rpartition("}")[2]
