"""Tables sampled from small pools of edge-case values, with many ties, nulls and near-duplicates.

All names, addresses and malformed strings are synthetic.
"""

import csv
import datetime
import io
import random
import unicodedata
from decimal import Decimal

from tallyhouse.plans.property.schema import RAW_COLUMNS
from tests.builders import (
    DEFAULT_RECEIVED_AT,
    make_archive,
    make_change,
    make_styled_cell,
    make_workbook,
)

_SALE_VALUES = {
    "parcelid": ["HOT"] * 12
    + ["hot", "HÖT", "HOT ", ""]
    + [f"P{n}" for n in range(24)],
    "landuse": ["HOUSE"] * 4 + ["house", "HOUSE ", "", None, None],
    "propertyaddress": [
        *[
            "1 OAK ST, ÄLTON",
            "1 oak st, alton",
            unicodedata.normalize("NFD", "1 OAK ST, ÄLTON"),
        ],
        *[
            "1  OAK ST, ALTON ",
            "2 ELM RD, UNIT 3, BRILL",
            "NO COMMA",
            "3 FIR LN,",
            ", BRILL",
        ],
        *[" ", "", "", None],
    ],
    "saledate": [
        *[
            "March 7, 2019",
            "March 07, 2019",
            "MARCH 7, 2019",
            "April 7, 2019",
            "April 8, 2019",
        ],
        *["December 31, 2019", "February 29, 2020", "may 1, 2020", "June 2, 2022"] * 2,
        *[
            "February 29, 2019",
            "Mar 7, 2019",
            "March 7,2019",
            "2019-03-07",
            "May 1, 2020\n",
        ],
        *["", None],
    ],
    "saleprice": [
        *[9900, 9999, 10000, 10101, 10102] * 3,
        10,
        -500,
        2_000_000_000,
        0,
        None,
    ],
    "legalreference": ["D-1", "d-1", "D 1", "D-2", "D-3", "--", "", None],
    "soldasvacant": [
        "Y",
        "y",
        "Ý",
        "Y ",
        "N",
        "ñ",
        "Yes",
        "YES",
        "No",
        "Unsure",
        "",
        None,
    ],
    "ownername": [
        *["ASH, ANN"] * 4,
        *[
            "ash, ann ",
            "ASH, AN",
            "ASH, ANNA",
            "ASH, ÁNN",
            "SH, ANN",
            "ASH, NAN",
            "A",
            "B",
            "B",
        ],
        *[
            "🍕 LLC",
            "🍕 LLC",
            "🍕🍕 LLC",
            "LONG " * 90,
            "LONG " * 90,
            "LONG " * 45 + "LANG ",
        ],
        *["LONG " * 44 + "LUNG " + "LONG " * 45, " ", "", None],
    ],
    "owneraddress": [
        *[
            "1 OAK ST, ALTON, ZQ",
            "1 oak st,älton,zq",
            "2 ELM RD , BRILL , ZQ",
            "9 BAY CT, ALTON",
        ],
        *["a,,c", "a, b, c, d", "C/O DESK\n4 ASH DR,\tBRILL, ZQ", " ", "", None],
    ],
    "acreage": [0.25, 0.25, 1.1, 0.0, -0.0, None],
    "taxdistrict": ["INNER", "0", "", None],
    "landvalue": [100, 2_000_000_000, 0, None],
    "buildingvalue": [200, 2_000_000_000, 0, None],
    "totalvalue": [300, 300, 700, 700, 2_000_000_000, -1, 0, None],
    "yearbuilt": [1990, 1990, 0, None],
    "bedrooms": [3, 0, None],
    "fullbath": [1, 0, None],
    "halfbath": [0, None],
}

_LINE_VALUES = {
    "shop_id": [1, 1, 1, 1, 2, -3, None],
    "order_date": [
        *map(datetime.date.fromisoformat, ["2023-12-31", "2024-01-01"] * 3),
        *map(datetime.date.fromisoformat, ["2023-03-10", "2024-01-05", "2024-03-10"]),
        None,
    ],
    "order_time": [
        *[
            "23:00:00",
            "23:50:00",
            "23:59:59",
            "00:00:00",
            "00:10:00",
            "00:20:01",
            "00:59:59",
        ]
        * 2,
        *["01:59:00", "02:05:00", "10:00:00"],
        *["24:00:00", "9:15:00", "18:30", "12:00:00\n", "", None],
    ],
    "pizza_id": ["plain_m"] * 4 + ["PLAIN_M", "hot_l", "creme_s", "odd", "", None],
    "pizza_name": ["Plain"] * 4
    + ["Crème", unicodedata.normalize("NFD", "Crème"), "Ｚ", "🍕", None],
    "pizza_category": ["Classic", "Classic", "10", "9", "", None],
    "quantity": [1, 1, 1, 2, 10, 61, 0, -1, None],
    "total_price": [
        *map(Decimal, ["10.00", "10.00", "20.00", "0.00", "-10.00", "0.01"]),
        None,
    ],
    "received_at": [
        datetime.datetime(2024, 7, 1),
        datetime.datetime(2024, 1, 1, 23, 59),
        DEFAULT_RECEIVED_AT,
    ],
}

_RAW_PIZZA_IDS = ["hot_l", "plan_m", " Crème_S ", "HOTT_L", "hot-l", "palin_m", "h"]
_RAW_PIZZA_IDS += ["note " * 99, "", None]
_BAD_FIELDS = [
    "120,000",
    "$5",
    " 7 ",
    "+7",
    "2.5",
    "1e3",
    "99999999999",
    'say "hi"',
    "NULL",
    "\\N",
]


def generate_tables() -> dict[str, list[dict]]:
    """Generate all input tables deterministically."""
    rng = random.Random(7)
    sales = _generate_sales(rng)
    return {
        "property_sales": sales,
        "property_changes": _generate_changes(rng, sales),
        "property_files": _generate_csv_files(rng, sales),
        "order_lines": _generate_order_lines(rng),
        "order_archives": _generate_archives(),
        "pizza_menu": [
            {"pizza_id": "plain_m", "pizza_name": "Plain", "unit_price": Decimal(10)},
            {
                "pizza_id": "hot_l",
                "pizza_category": "Classic",
                "unit_price": Decimal(20),
            },
            {"pizza_id": "creme_s"},
            {"pizza_id": "unsold", "pizza_name": "Unsold"},
        ],
        "phone_order_lines": [
            {"entry_id": n, "pizza_id": raw_id, "quantity": n % 3 or None}
            for n, raw_id in enumerate(_RAW_PIZZA_IDS * 2)
        ],
    }


def _generate_random_row(rng: random.Random, pools: dict[str, list]) -> dict:
    return {column: rng.choice(pool) for column, pool in pools.items()}


def _mutate_row(rng: random.Random, row: dict, pools: dict[str, list]) -> dict:
    column = rng.choice(list(pools))
    return {**row, column: rng.choice(pools[column])}


def _generate_sales(rng: random.Random) -> list[dict]:
    rows = [_generate_random_row(rng, _SALE_VALUES) for _ in range(200)]
    rows += [_mutate_row(rng, rng.choice(rows), _SALE_VALUES) for _ in range(150)]
    for n in range(60):
        # Build short chains of rows linked alternately by parcel or name and by deed or address.
        first_key = f"{n // 10}-{n // 2}"
        second_key = f"{n // 10}-{(n + 1) // 2}"
        link_keys = {"parcelid": first_key, "legalreference": second_key}
        rows.append(
            {
                **rng.choice(rows),
                **link_keys,
                "ownername": first_key,
                "owneraddress": second_key,
            }
        )
    ids = rng.sample([*range(-5, 400), *range(2**40, 2**40 + 100)], len(rows))
    return [
        {**row, "uniqueid": uniqueid} for row, uniqueid in zip(rows, ids, strict=True)
    ]


def _generate_changes(rng: random.Random, sales: list[dict]) -> list[dict]:
    targets = sorted(sales, key=lambda row: row["uniqueid"])[:30] + rng.sample(
        sales, 30
    )
    targets += [
        {**rng.choice(sales), "uniqueid": new_id} for new_id in (-9, -8, 500, 2**50)
    ]
    rows = [
        make_change(
            n,
            _mutate_row(rng, rng.choice(targets), _SALE_VALUES),
            withdrawn=rng.random() < 0.3,
        )
        for n in range(150)
    ]
    return rng.sample(rows + rows[:20], 170)


def _generate_csv_files(rng: random.Random, sales: list[dict]) -> list[dict]:
    texts = [
        None,
        "",
        "only a header",
        "header\r\n\r\n",
        "\n900,first line was empty\n \n,\n",
    ]
    for line_ending, quoting in [
        ("\n", csv.QUOTE_MINIMAL),
        ("\r\n", csv.QUOTE_ALL),
    ] * 2:
        buffer = io.StringIO(newline="")
        buffer.write("\N{BYTE ORDER MARK}any,header" + line_ending)
        for row in rng.sample(sales, 80):
            fields = [row[column] for column in RAW_COLUMNS] + ["surplus"]
            fields[rng.choice([0, 1, 5, 8, 10, 18])] = rng.choice(
                [*_BAD_FIELDS, "", "É" * 21]
            )
            terminator = line_ending * rng.choice([1, 1, 2])
            writer = csv.writer(buffer, lineterminator=terminator, quoting=quoting)
            writer.writerow(fields[: rng.choice([19] * 6 + [1, 2, 9, 20])])
        texts.append(
            buffer.getvalue().rstrip() if len(texts) % 2 else buffer.getvalue()
        )
    texts.append(texts[-1])
    return [
        {
            "file_id": file_id,
            "file_name": "same name.csv",
            "received_at": DEFAULT_RECEIVED_AT,
            "csv_text": text,
        }
        for file_id, text in zip([1, 2, 3, 4, 5, 100, 20, -1, 9, 8], texts, strict=True)
    ]


def _generate_order_lines(rng: random.Random) -> list[dict]:
    order_ids = [1] * 30 + [None, -64, -65, 2**40] + rng.sample(range(200), 150)
    rows = [
        {
            **_generate_random_row(rng, _LINE_VALUES),
            "line_id": n * 2**18,
            "order_id": rng.choice(order_ids),
        }
        for n in range(700)
    ]
    duplicates = rng.sample(rows, 40)
    rows_to_mutate = rng.sample(rows, 160)
    rows += duplicates + [_mutate_row(rng, row, _LINE_VALUES) for row in rows_to_mutate]
    return rng.sample(rows, len(rows))


def _generate_archives() -> list[dict]:
    def make_upload(*day_offsets: int) -> bytes:
        rows = [[make_styled_cell(1, 45292 + offset), 2, 7.5] for offset in day_offsets]
        return make_archive(
            {
                "a.xlsx": make_workbook(
                    [["order_date", "quantity", "total_price"], *rows]
                )
            }
        )

    contents = [
        make_upload(0, 0, 1),
        None,
        make_upload(0, 0, 1),
        b"no zip",
        make_upload(1, 40),
        make_upload(0, 0, 1),
    ]
    return [
        {
            "archive_id": n,
            "archive_name": "till.zip",
            "received_at": DEFAULT_RECEIVED_AT,
            "zip_bytes": content,
        }
        for n, content in enumerate(contents, 1)
    ]
