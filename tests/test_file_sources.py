"""Tests for CSV, ZIP archive and workbook sources. The corrupt files are synthetic."""

import datetime
import hashlib
import io
import random
import re
import zipfile
from decimal import Decimal
from xml.dom import minidom

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.types import StructType

from tallyhouse.plans.orders import loading, queries
from tallyhouse.sources import archives, decoding, delimited, folders, workbooks
from tests.builders import make_archive, make_styled_cell, make_workbook
from tests.compare import assert_same_rows, rows

HEADER = list(loading.WORKBOOK_COLUMNS)


@pytest.fixture
def load(table):
    """Return a function that loads one workbook with the given column types."""

    def load_workbook(content, types=None):
        return workbooks.xlsx_load(table("content binary", [(content,)]), types)

    return load_workbook


def test_csv_records(table):
    text = 'a "header\r\n1,"x, ""y""\r\nz",\r\n\r\n\n2,5" nail\n"NULL",\\N,"",more\n \n#4,\\,"é"'
    files_df = table("id int, text string", [(1, text), (2, None), (3, "header")])
    assert rows(
        delimited.csv_records(files_df, "text", ["a", "b.c", "d"]).drop("id")
    ) == [
        (1, "1", 'x, "y"\r\nz', ""),
        (2, "2", '5" nail', None),
        (3, None, None, ""),
        (4, " ", None, None),
        (5, "#4", "\\", "é"),
    ]


def test_csv_records_handles_long_fields_and_records(table):
    field = 'a "b",\n' * 50_000
    text = 'header\n"' + field.replace('"', '""') + '"\nx' + ",y" * 30_000
    records_df = delimited.csv_records(
        table("text string", [(text,)]), "text", ["a", "b"]
    )
    assert rows(records_df) == [(1, field, None), (2, "x", "y")]


@pytest.mark.parametrize("piece_lines", [1, 4])
def test_chunked_csv_read_matches_whole_file_read(
    spark, tmp_path, setting, piece_lines
):
    rng = random.Random(2)
    fields = [
        "",
        "é",
        '5" nail',
        '"a,b"',
        '"x\n\ny,z\r\n"',
        '"\n"',
        '"""\n"""',
        '",\n,"',
    ]
    for name in ("1 [a].csv", "2.csv"):
        records = [
            ",".join(rng.choices(fields, k=rng.randint(1, 4))) for _ in range(150)
        ]
        text = 'odd "header' + "".join(
            rng.choice(["\n", "\r\n"]) + record for record in records
        )
        (tmp_path / name).write_bytes(text.encode())
    (tmp_path / "3.csv").write_text("header\nsmall")

    expected = rows(delimited.read_csv_records(spark, str(tmp_path), "abc"))
    setting("spark.sql.files.maxPartitionBytes", 500)
    chunked_df = delimited.read_csv_records(
        spark, str(tmp_path), "abc", 100, piece_lines
    )
    assert len(expected) > 280 and rows(chunked_df) == expected


def test_csv_load_accepts_reader_options(spark, tmp_path):
    (tmp_path / "a.csv").write_text("1;'x;\\'y'\nNULL;\\N\n")
    options = {
        "sep": ";",
        "quote": "'",
        "escape": "\\",
        "header": False,
        "multiLine": False,
    }
    schema = StructType.fromDDL("a int, b string")
    loaded_df = delimited.csv_load(spark, str(tmp_path), schema, **options)
    assert rows(loaded_df) == [(None, None), ("1", "x;'y")]


@pytest.mark.parametrize("piece_lines", [1, 3])
def test_chunked_csv_read_handles_trailing_cr_and_unclosed_quotes(
    spark, tmp_path, piece_lines
):
    files = {
        "h\n1,a\r\n2,b\r": [("1", "a", None), ("2", "b", None)],
        "h\n1\n\r": [("1", None, None)],
        'h\n2,"open': [("2", '"open', None)],
        'h\n"a\nb"\n2,"open'
        + "\nx" * 5: [("a\nb", None, None), ("2", '"open', None)]
        + [("x", None, None)] * 5,
    }
    for file_no, text in enumerate(files):
        (tmp_path / f"{file_no}.csv").write_bytes(text.encode())
    expected = [
        (file_no, f"{file_no}.csv", record_no, *record)
        for file_no, records in enumerate(files.values())
        for record_no, record in enumerate(records, 1)
    ]
    for size_limit in (0, 1000):
        result_df = delimited.read_csv_records(
            spark, str(tmp_path), "abc", size_limit, piece_lines
        )
        assert rows(result_df) == expected


def test_write_and_read_files_round_trip(spark, table, tmp_path):
    folder = tmp_path / "in box"
    expected = [
        (None, ".hidden/_4.csv", b"unlisted"),
        (None, "7 nested/north.CSV", b"more"),
        (-1, "-1.csv", b"\x00\xff"),
        (3, "3.csv", b""),
        (12, "12.csv", b"text"),
    ]
    files_df = table(
        "name string, body binary", [(name, body or None) for _, name, body in expected]
    )
    folders.write_files(files_df, str(folder), "name", "body")
    (folder / "5.txt").write_bytes(b"other kind")
    assert (
        rows(folders.read_files(spark, str(folder), "csv").drop("uri", "length"))
        == expected
    )


def test_large_member_is_chunked_without_affecting_other_members(table, monkeypatch):
    monkeypatch.setattr(decoding, "HELD_BYTES", 100)
    workbook = make_workbook([["n"], [1]])
    log = random.Random(1).randbytes(25_000)
    uploads_df = table(
        "content binary", [(make_archive({"a.xlsx": workbook, "big.log": log}),)]
    )
    chunks = rows(
        archives.unpack(uploads_df, "%.log", 10_000).select(
            "chunk_no", "content", "sha256"
        )
    )
    assert b"".join(content for _, content, _ in chunks) == log
    assert [digest for *_, digest in chunks] == [
        None,
        None,
        hashlib.sha256(log).hexdigest(),
    ]

    workbooks_df = workbooks.extract_workbooks(uploads_df, max_bytes=10_000)
    loaded_df = workbooks.xlsx_load(workbooks_df, {"n": "bigint"})
    assert rows(loaded_df.select("member", "n")) == [("a.xlsx", 1)]
    with pytest.raises(SparkRuntimeException, match="a.xlsx is larger"):
        workbooks.extract_workbooks(uploads_df, max_bytes=100).collect()


def test_sheet_exceeding_buffer_limit_is_read_atomically(table, monkeypatch):
    monkeypatch.setattr(decoding, "HELD_CELLS", 5)
    valid_xml = '<row><c t="str"><v>n</v></c></row>' + "<row><c><v>1</v></c></row>" * 20
    workbooks_df = table(
        "id int, content binary",
        [(1, make_workbook(valid_xml)), (2, make_workbook(valid_xml + "<row>"))],
    )
    counts_df = (
        workbooks.read_sheet_rows(workbooks_df).groupBy("id", "row_type").count()
    )
    assert rows(counts_df) == [(1, "data", 20), (1, "header", 1), (2, "unreadable", 1)]


def test_extract_members_from_valid_and_corrupt_archives(spark, table, database):
    members = {
        "dir/": b"",
        "../é.txt": b"abc",
        "inner.zip": make_archive({"x": "y"}),
        "none": b"",
    }
    bad_crc_zip = make_archive(
        {"fine": "1", "hit": "payload"}, zipfile.ZIP_STORED
    ).replace(b"payl", b"Payl")
    contents = [
        make_archive(members),
        make_archive({"dir/": ""}),
        None,
        b"",
        make_archive(members)[:-30],
        bad_crc_zip,
    ]
    uploads_df = table("archive_id bigint, content binary", enumerate(contents))
    files = list(members.items())[1:]
    assert rows(loading.extract_members(uploads_df, database)) == [
        *[
            (0, n, name, len(content), hashlib.sha256(content).hexdigest(), "ok")
            for n, (name, content) in enumerate(files, 1)
        ],
        (1, 0, None, None, None, "empty"),
        *[(n, 0, None, None, None, "unreadable") for n in range(2, 6)],
    ]
    stored_df = spark.table(f"{database}.{loading.MEMBERS_TABLE}").filter(
        "status = 'ok'"
    )
    assert rows(stored_df.select("member", "content")) == files


def test_zip_extract_filters_members_by_pattern(spark, tmp_path):
    (tmp_path / "1.zip").write_bytes(make_archive({"a.TXT": "a", "b.bin": "b"}))
    members_df = archives.zip_extract(spark, str(tmp_path), "%.txt")
    assert rows(members_df.select("member")) == [("a.TXT",)]


def test_text_cells(load):
    shared_strings = (
        "<t> a </t>",
        "<r><t>b</t></r><r><rPr/><t>c_x000D_</t></r><rPh><t>hint</t></rPh>",
    )
    cells = [
        ('t="s"', "<v>0</v>"),
        ('t="s"', "<v>1</v>"),
        ('t="str"', "<f>A1</f><v>saved</v>"),
    ]
    cells += ["x & é", 5, ('t="e"', "<v>#N/A</v>"), ('t="b"', "<v>1</v>")]
    workbook = make_workbook([["t"], *[[cell] for cell in cells]], shared_strings)
    expected = [" a ", "bc\r", "saved", "x & é", None, None, None]
    assert rows(load(workbook, {"t": "string"})) == list(enumerate(expected, 2))


def test_number_cells(load):
    cells = [
        3,
        "3",
        2.5,
        ("", "<f>1+1</f><v>2.0</v>"),
        ("", "<v>1E+3</v>"),
        2**53 + 1,
        1e30,
    ]
    cells.append(("", "<v>16.049999999999997</v>"))
    workbook = make_workbook([["n", "money"], *[[cell, cell] for cell in cells]])
    actual = rows(
        load(workbook, {"n": "bigint", "money": "decimal(18,2)", "absent": "bigint"})
    )
    assert [row[1] for row in actual] == [3, None, None, 2, 1000, 2**53 + 1, None, None]
    assert [row[2] for row in actual] == [
        3,
        None,
        2.5,
        2,
        1000,
        2**53 + 1,
        None,
        Decimal("16.05"),
    ]
    assert {row[3] for row in actual} == {None}


@pytest.mark.parametrize(
    ("date1904", "days"),
    [
        (
            False,
            {
                0: None,
                1: "1900-01-01",
                60: None,
                61: "1900-03-01",
                45292.9: "2024-01-01",
            },
        ),
        (
            True,
            {
                -1: None,
                0: "1904-01-01",
                60: "1904-03-01",
                43830: "2024-01-01",
                1e300: None,
            },
        ),
    ],
)
def test_date_cells(load, date1904, days):
    workbook = make_workbook(
        [["d"], *[[make_styled_cell(1, serial)] for serial in days]], date1904=date1904
    )
    actual = [day and day.isoformat() for _, day in rows(load(workbook, {"d": "date"}))]
    assert actual == list(days.values())


def test_time_cells(load):
    times = {
        0: "00:00:00",
        0.460983796296296: "11:03:49",
        2.31481481481481e-05: "00:00:02",
    }
    times |= {0.99999: "23:59:59", 0.999999: "00:00:00", -0.1: None, 1.5: None}
    workbook = make_workbook(
        [["t"], *[[make_styled_cell(2, fraction)] for fraction in times]]
    )
    assert [time for _, time in rows(load(workbook, {"t": "time"}))] == list(
        times.values()
    )


def test_preserves_row_numbers_and_column_positions(load):
    style_only_row = [('s="1"', "")]
    unselected_column_row = [None, None, None, 4]
    workbook = make_workbook(
        [
            ["b", None, "a", "other"],
            [1, 2, 3],
            [],
            style_only_row,
            unselected_column_row,
        ]
    )
    assert rows(load(workbook, {"a": "bigint", "b": "bigint"})) == [
        (2, 3, 1),
        (5, None, None),
    ]
    header = '<row><c/><c t="inlineStr"><is><t>a</t></is></c></row>'
    unnumbered_workbook = make_workbook(
        header + "<row><c><v>1</v></c><c><v>2</v></c></row>" * 20_000
    )
    assert rows(load(unnumbered_workbook, {"a": "bigint"})) == [
        (n, 2) for n in range(2, 20_002)
    ]


def test_infers_column_types_from_most_frequent_cell_type(table, load):
    workbook = make_workbook(
        [
            ["day", "clock", "amount", "count", "tie", "void"],
            [
                make_styled_cell(1, 45292),
                make_styled_cell(2, 0.5),
                make_styled_cell(5, 1.5),
                1,
                "a",
            ],
            [
                make_styled_cell(3, 45293.5),
                make_styled_cell(4, 0.25),
                2,
                ('t="e"', "<v>#N/A</v>"),
                1,
            ],
        ]
    )
    sheet_rows_df = workbooks.read_sheet_rows(
        table("content binary", [(workbook,), (b"junk",)])
    )
    assert rows(workbooks.infer_columns(sheet_rows_df)) == [
        ("amount", 1, 0, 1, 1, 0, 0, 0, "double"),
        ("clock", 1, 0, 0, 0, 0, 2, 0, "time"),
        ("count", 1, 0, 1, 0, 0, 0, 1, "bigint"),
        ("day", 1, 0, 0, 0, 2, 0, 0, "date"),
        ("tie", 1, 1, 1, 0, 0, 0, 0, "string"),
        ("void", 1, 0, 0, 0, 0, 0, 0, "string"),
    ]
    assert rows(load(workbook))[0] == (
        2,
        1.5,
        "12:00:00",
        1,
        datetime.date(2024, 1, 1),
        "a",
        None,
    )


def test_resolves_column_name_collisions(table):
    first = make_workbook(
        [
            ["quantity", "cells", "member", "date1904"],
            [1, 2, 3, make_styled_cell(1, 45292)],
        ]
    )
    second = make_workbook([["Quantity"], [4]])
    workbooks_df = table("member string, content binary", [("a", first), ("b", second)])
    loaded_df = workbooks.xlsx_load(workbooks_df)
    assert loaded_df.columns[2:] == [
        "Quantity",
        "cells",
        "date1904",
        "member_2",
        "quantity_2",
    ]
    assert rows(loaded_df) == [
        ("a", 2, None, 2, datetime.date(2024, 1, 1), 3, 1),
        ("b", 2, 4, None, None, None, None),
    ]


def test_selects_sheet_by_name_or_index(table):
    workbooks_df = table("content binary", [(make_workbook([["order_id"], [1]]),)])
    for sheet, expected in {"Orders": [(2, 1)], 1: [(2, 999)], "Absent": []}.items():
        assert (
            rows(workbooks.xlsx_load(workbooks_df, {"order_id": "bigint"}, sheet))
            == expected
        )


def test_datetime_cells_preserve_time_of_day(load):
    cells = [make_styled_cell(3, 45292.75), make_styled_cell(3, 45292.999999)]
    cells.append(('t="d"', "<v>2024-01-01T02:30:00.6</v>"))
    workbook = make_workbook([["d", "t"], *[[cell, cell] for cell in cells]])
    assert [
        (str(d), str(t))
        for _, d, t in rows(load(workbook, {"d": "date", "t": "timestamp"}))
    ] == [
        ("2024-01-01", "2024-01-01 18:00:00"),
        ("2024-01-01", "2024-01-02 00:00:00"),
        ("2024-01-01", "2024-01-01 02:30:01"),
    ]


def test_loads_all_sheets_as_typed_cells(table, database):
    cells = [" x", 0.1, make_styled_cell(3, 1.5), make_styled_cell(2, 0.25)]
    cells += [('t="b"', "<v>0</v>"), ('t="e"', "<v>#N/A</v>")]
    members = {
        "note": "",
        "a.xlsx": make_workbook([["h", "h", 5], cells], date1904=True),
        "b.xlsx": "",
    }
    uploads = [(1, "a.zip", make_archive(members)), (2, "b.zip", None)]
    uploads = table("archive_id bigint, archive_name string, content binary", uploads)
    orders_row_key = (1, 2, 1, "Orders", 2)
    noon = datetime.datetime(1904, 1, 2, 12)
    assert rows(loading.load_cell_table(uploads, database)) == [
        (*orders_row_key, 1, "h", "text", " x", None, None),
        (*orders_row_key, 2, "h", "number", None, 0.1, None),
        (*orders_row_key, 3, None, "datetime", None, None, noon),
        (*orders_row_key, 4, None, "time", None, 0.25, None),
        (*orders_row_key, 5, None, "boolean", "false", None, None),
        (*orders_row_key, 6, None, "error", "#N/A", None, None),
        (1, 2, 2, "Draft", 2, 1, "order_id", "number", None, 999.0, None),
    ]


def test_load_report_lists_every_file_in_mixed_folder(spark, tmp_path, database):
    workbook = make_workbook([["quantity", "total_price"], [2, 7.5], [None, 1]])
    archive = make_archive(
        {"a.xlsx": workbook, "blank.xlsx": make_workbook([]), "bad.xlsx": ""}
    )
    files = {
        ".loose.XLSX": (workbook, "workbook", "ok", 1, 0, 2, 2, 8.5),
        "_in/3.zip": (archive, "archive", "ok", 2, 1, 2, 2, 8.5),
        "bad.xlsx": (b"lock", "workbook", "unreadable", 0, 1, 0, 0, 0),
        "empty.zip": (b"", "archive", "unreadable", 0, 0, 0, 0, 0),
        "no members.zip": (make_archive({}), "archive", "ok", 0, 0, 0, 0, 0),
        "notes": (b"skip", "other", "ignored", 0, 0, 0, 0, 0),
    }
    (tmp_path / "_in").mkdir()
    for name, (content, *_) in files.items():
        (tmp_path / name).write_bytes(content)
    report_df = loading.load_upload_folder(spark, str(tmp_path), database)
    expected = [(name, len(content), *rest) for name, (content, *rest) in files.items()]
    assert rows(report_df.drop("reason")) == expected


def test_reports_unreadable_uploads_and_overwrites_on_rerun(spark, tmp_path, database):
    valid_workbook = make_workbook([["quantity", "order_id"], [2, 1], [2, 1]])
    truncated_workbook = make_workbook(
        '<row><c t="str"><v>order_id</v></c></row><row><c><v>1</v></c></row><row>'
    )
    members = {
        "a/x.XLSX": valid_workbook,
        "cut.xlsx": truncated_workbook,
        "~$x.xlsx": "lock",
        "notes.txt": "skip",
    }
    (tmp_path / "1.zip").write_bytes(make_archive(members))
    (tmp_path / "2.zip").write_bytes(b"upload failed")
    result = loading.load_order_table(spark, str(tmp_path), database)
    assert rows(result.lines.select("member", "sheet_row", "order_id", "quantity")) == [
        ("a/x.XLSX", 2, 1, 2),
        ("a/x.XLSX", 3, 1, 2),
    ]
    assert rows(result.unreadable.drop("reason")) == [
        (1, "1.zip", "cut.xlsx", "unreadable_workbook"),
        (1, "1.zip", "~$x.xlsx", "unreadable_workbook"),
        (2, "2.zip", None, "unreadable_archive"),
    ]
    reasons = [reason.partition(":")[0] for *_, reason in rows(result.unreadable)]
    assert reasons == ["ParseError", "BadZipFile", "BadZipFile"]

    for name in ("1.zip", "2.zip"):
        (tmp_path / name).write_bytes(make_archive({"x.xlsx": valid_workbook}))
    rerun_result = loading.load_order_table(spark, str(tmp_path), database)
    assert (rerun_result.lines.count(), rerun_result.unreadable.count()) == (4, 0)


def test_sample_workbooks_match_reference_parser(spark, medium_dir):
    expected = []
    for upload in pq.read_table(f"{medium_dir}/order_archives.parquet").to_pylist():
        for member, content in _unzip(upload["zip_bytes"]).items():
            if member.lower().endswith(".xlsx") and (parts := _unzip(content)):
                expected += [
                    (upload["archive_id"], member, *row)
                    for row in _parse_reference_rows(parts)
                ]
    assert len(expected) > 1000
    assert_same_rows(queries.order_workbook_load(spark, medium_dir).collect(), expected)


def _unzip(content):
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return {}
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        return {name: archive.read(name) for name in archive.namelist()}


def _parse_reference_rows(parts):
    def find_elements(part, tag):
        return minidom.parseString(parts.get(part, "<none/>")).getElementsByTagName(tag)

    def get_text(node, tag):
        return "".join(
            element.firstChild.data for element in node.getElementsByTagName(tag)
        )

    def parse_cell(cell):
        cell_type = cell.getAttribute("t")
        raw_value = get_text(cell, "v")
        if cell_type in ("s", "inlineStr"):
            return get_text(shared_strings[int(raw_value)] if raw_value else cell, "t")
        return float(raw_value) if raw_value and not cell_type else None

    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    sheet_path = targets[
        find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    ]
    shared_strings = find_elements("xl/sharedStrings.xml", "si")
    epoch = (
        (1904, 1, 1) if b'date1904="1"' in parts["xl/workbook.xml"] else (1899, 12, 30)
    )
    converters = {
        "order_id": lambda n: int(n) if n.is_integer() else None,
        "order_date": lambda n: datetime.date(*epoch) + datetime.timedelta(n),
        "order_time": lambda n: str(
            datetime.timedelta(seconds=int(n * 86400 + 0.5))
        ).zfill(8),
        "quantity": lambda n: int(n) if n.is_integer() else None,
        "total_price": lambda n: Decimal(f"{n:.2f}"),
    }
    header = None
    for row in find_elements(f"xl/{sheet_path}", "row"):
        cells = {
            re.sub(r"\d", "", c.getAttribute("r")): parse_cell(c)
            for c in row.childNodes
        }
        if header is None:
            header = {name: letter for letter, name in cells.items()}
        elif get_text(row, "v") or get_text(row, "t"):
            values = {name: cells.get(header.get(name)) for name in HEADER}
            expected_types = dict.fromkeys(converters, float)
            valid_values = {
                n: v
                for n, v in values.items()
                if isinstance(v, expected_types.get(n, str))
            }
            typed_values = {
                name: converters.get(name, str)(v) for name, v in valid_values.items()
            }
            yield int(row.getAttribute("r")), *map(typed_values.get, HEADER)
