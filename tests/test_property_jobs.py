"""Tests for the property jobs, using hand-computed expected results. All sales are synthetic."""

import datetime
import math

import pytest

from tallyhouse.functions.matching import match_by_collation, exact, folded
from tallyhouse.plans.property import (
    addresses,
    cleaning,
    history,
    loading,
    maintenance,
    market,
    origins,
    queries,
)
from tallyhouse.plans.property.schema import MEASURES
from tallyhouse.sources.workspace import materialize
from tests.builders import make_change, make_dataframe, make_sale, write_tables
from tests.compare import connect_duckdb, rows

SALES = [
    make_sale(1, soldasvacant="Y", owneraddress="9 ELM ST, BRILL", halfbath=0),
    make_sale(2, propertyaddress=""),
    make_sale(3, propertyaddress="9 ELM ST, ALTON", saledate="Smarch 1, 2020"),
    make_sale(4, saledate="March 07, 2019", soldasvacant="y"),
    make_sale(5, "B", propertyaddress="", saledate=""),
    make_sale(6, "B", propertyaddress=None, saledate=None),
    make_sale(7, "C", propertyaddress="NO COMMA", soldasvacant="Maybe"),
    make_sale(8, "ç", propertyaddress="no comma"),
    make_sale(9, "D", propertyaddress=" ", soldasvacant="Y "),
]
DAY = datetime.date(2019, 3, 7)


@pytest.fixture
def raw(spark):
    return make_dataframe(spark, "property_sales", SALES)


@pytest.fixture
def deliveries(tmp_path):
    (tmp_path / "10.csv").write_text('h\n1,late\n2,A,,,"March 7, 2019",$5\nx,A\n3\n')
    (tmp_path / "9.csv").write_text(
        f'h\n1,{"P" * 21},,"1 BAD RD, X"\n1,A,,"1 OAK ST, ALTON"\n'
    )
    return tmp_path


def ids(df):
    return sorted(row.uniqueid for row in df.select("uniqueid").collect())


def test_cleaning_writes_tables_and_quality_report(spark, raw, database):
    result = cleaning.run_cleaning(raw, database)
    columns = ["uniqueid", "newpropertycity", "newsaledate", "soldasvacant"]
    columns += ["newownerstate", "halfbath"]
    assert rows(result.table.select(columns)) == [
        (1, " ALTON", DAY, "Yes", "", None),
        (3, " ALTON", None, None, None, None),
        (4, " ALTON", DAY, "Yes", None, None),
        (5, None, None, None, None, None),
        (7, "NO COMMA", DAY, "Maybe", None, None),
        (9, " ", DAY, "Y ", None, None),
    ]
    assert rows(spark.table(f"{database}.{cleaning.WORKING_TABLE}")) == rows(raw)
    assert rows(spark.table(f"{database}.{cleaning.REPORT_TABLE}")) == [
        ("remaining_duplicates", 0),
        ("unfilled_addresses", 1),
        ("unreadable_dates", 1),
    ]


@pytest.mark.parametrize(
    ("match", "spared"),
    [(folded, []), (match_by_collation("UNICODE_CI"), [8]), (exact, [8])],
)
def test_deduplication_respects_match_strategy(raw, match, spared):
    assert ids(cleaning.clean_sales(raw, match)) == [1, 3, 4, 5, 7, *spared, 9]


def test_property_job_can_restart_after_failure(
    spark, deliveries, database, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(cleaning, "standardize", lambda *args: 1 / 0)
        cleaning.run_property_job(spark, str(deliveries), database)
    (deliveries / "11.csv").write_text((deliveries / "9.csv").read_text())

    clean_df = cleaning.run_property_job(spark, str(deliveries), database).table
    streets_df = clean_df.select("uniqueid", "newpropertyaddress")
    assert rows(streets_df) == [(1, "1 OAK ST"), (2, "1 OAK ST")]
    loaded_df = spark.sql(
        f"SELECT nth_token(propertyaddress, ',', 2) FROM {database}.sales_raw"
    )
    assert rows(loaded_df) == [("",), ("ALTON",)]


def test_quarantine_stores_full_rejected_records(spark, deliveries, database):
    assert rows(loading.quarantine_rejects(spark, str(deliveries), database)) == [
        (9, 1, "parcelid", "long_parcel", "P" * 21),
        (10, 1, "uniqueid", "repeated_id", "1"),
        (10, 2, "saleprice", "bad_number", "$5"),
        (10, 3, "uniqueid", "bad_id", "x"),
        (10, 4, "parcelid", "null_parcel", None),
    ]
    quarantined_df = spark.table(f"{database}.{loading.QUARANTINE_TABLE}")
    assert quarantined_df.count() == 4
    long_parcel_df = quarantined_df.filter("problem = 'long_parcel'").select(
        "file_name", "propertyaddress"
    )
    assert rows(long_parcel_df) == [("9.csv", "1 BAD RD, X")]


@pytest.mark.parametrize(
    ("update", "expected"),
    [
        (maintenance.append_new_sales, {1: None, 2: None, 20: 3}),
        (maintenance.merge_changes, {2: 2, 20: 4}),
        (maintenance.delete_sales, {}),
    ],
)
def test_updates_are_idempotent(spark, raw, tmp_path, update, expected):
    changes = [
        make_change(1, make_sale(1), withdrawn=True),
        make_change(2, make_sale(2)),
    ]
    changes_df = make_dataframe(
        spark,
        "property_changes",
        [*changes, make_change(3, make_sale(20)), make_change(4, make_sale(20))],
    )
    target_table = maintenance.sales_table(spark, str(tmp_path))
    target_table.overwrite(maintenance.with_null_change_id(raw))
    for _ in range(2):
        update(target_table, changes_df)
    expected = expected | dict.fromkeys(range(3, 10))
    assert rows(target_table.read().select("uniqueid", "change_id")) == sorted(
        expected.items()
    )


def test_refresh_updates_same_parcel_sales_and_is_idempotent(spark, raw, tmp_path):
    target_table = maintenance.sales_table(spark, str(tmp_path))
    target_table.overwrite(cleaning.clean_sales(raw))
    changes = [
        make_change(1, make_sale(1, "B")),
        make_change(2, make_sale(7, "elsewhere"), withdrawn=True),
    ]
    latest_changes_df = maintenance.latest_changes(
        make_dataframe(spark, "property_changes", changes)
    )
    diff_df = maintenance.refresh_clean_table(target_table, raw, latest_changes_df)
    assert rows(diff_df.select("uniqueid", "effect", "newpropertyaddress")) == [
        (1, "update", "1 OAK ST"),
        (2, "insert", "9 ELM ST"),
        (5, "update", "1 OAK ST"),
        (7, "delete", "NO COMMA"),
        (8, "insert", "no comma"),
    ]
    assert maintenance.refresh_clean_table(
        target_table, raw, latest_changes_df
    ).isEmpty()
    assert ids(target_table.read()) == [1, 2, 3, 4, 5, 8, 9]


def test_addresses_are_parsed_regardless_of_comma_placement(table):
    expected = {
        "12 Oak Street, Älton, zq": "12|OAK ST||ALTON|ZQ||",
        " 12  OAK ST. ,,\tALTON FALLS ,   ZQ,": "12|OAK ST||ALTON FALLS|ZQ||",
        "12 OAK ST APT 4B ALTON FALLS ZQ 12345": "12|OAK ST|4B|ALTON FALLS|ZQ|12345|",
        "12 OAK ST, SUITE #4, ALTON": "12|OAK ST|4|ALTON|||",
        "Unit 4, 12A North Park Place Drive West": "12A|N PARK PLACE DR W|4||||",
        "12 NORTH COURT, ALTON": "12|NORTH CT||ALTON|||",
        "12 1/2 BROADWAY #7, ALTON": "12 1/2|BROADWAY|7|ALTON|||",
        "12 FLAT ROCK ROAD, REAR, ST PAUL, ZQ": "12|FLAT ROCK RD||ST PAUL|ZQ||REAR",
        "C/O FRONT DESK\n12 OAK ST, ALTON, ZQ": "12|OAK ST||ALTON|ZQ||C/O FRONT DESK",
        "HOLD " * 5000 + "12 OAK ST": "12|OAK ST|||||" + ("HOLD " * 5000).strip(),
        "P.O. Box 9, ALTON, ZQ": "|PO BOX 9||ALTON|ZQ||",
        "OLD MILL": "|OLD MILL|||||",
        None: "||||||",
        f"1 {'LONG ' * 40}Street, Alton": f"1|{'LONG ' * 40}ST||ALTON|||",
    }
    parsed_df = addresses.parse_addresses(
        table("raw string", [(text,) for text in expected]), "raw"
    )
    actual = {
        text: "|".join(part or "" for part in parts)
        for text, *parts in parsed_df.collect()
    }
    assert actual == expected


def test_missing_address_parts_are_inferred_from_other_rows_unless_ambiguous(spark):
    sales = [
        make_sale(
            1, propertyaddress="1 Oak Street", owneraddress="1 OAK ST, ALTON, ZQ"
        ),
        make_sale(2, propertyaddress="2 ELM RD", owneraddress=" "),
        make_sale(
            3, propertyaddress="2 ELM RD, UNIT 5, ALTON", owneraddress="2 ELM RD, BRILL"
        ),
    ]
    standardized_df = addresses.standardize_addresses(
        make_dataframe(spark, "property_sales", sales)
    )
    columns = ["uniqueid", "standard_address", "city_inferred", "state_inferred"]
    assert rows(standardized_df.select(columns)) == [
        (1, "1 OAK ST, ALTON, ZQ", False, False),
        (1, "1 OAK ST, ALTON, ZQ", True, True),
        (2, "2 ELM RD", False, False),
        (3, "2 ELM RD UNIT 5, ALTON, ZQ", False, True),
        (3, "2 ELM RD, BRILL", False, False),
    ]


def test_sample_address_completeness_exceeds_99_percent(spark, medium_dir):
    actual = queries.address_standardize(spark, medium_dir).collect()
    complete_rows = [
        row
        for row in actual
        if row.house_number and row.street and row.city and row.state
    ]
    assert len(complete_rows) > 0.99 * len(actual)
    assert {row.street.split()[-1] for row in complete_rows} <= set(
        addresses.STREET_TYPES
    )


def test_approx_quartiles_are_within_rank_error_bounds(spark, large_dir):
    actual = queries.approx_property_quartiles(spark, large_dir).collect()
    assert [row.column_name for row in actual] == list(MEASURES)
    for row in actual:
        query = (
            f"SELECT {row.column_name} AS v FROM property_sales WHERE v <> 0 ORDER BY v"
        )
        values = [value for (value,) in connect_duckdb(large_dir).sql(query).fetchall()]
        n = len(values)
        assert (row.value_count, row.min_value, row.max_value) == (
            n,
            values[0],
            values[-1],
        )
        assert row.mean == pytest.approx(sum(values) / n)
        for p, estimate in [(0.25, row.p25), (0.5, row.p50), (0.75, row.p75)]:
            assert (
                estimate
                in values[math.floor((p - 0.001) * n) - 1 : math.ceil((p + 0.001) * n)]
            )


def test_frequent_owner_counts_are_within_error_bounds(spark, large_dir):
    query = "SELECT upper(trim(ownername)) AS name, count(*) FROM property_sales GROUP BY name"
    counts = {
        name: n for name, n in connect_duckdb(large_dir).sql(query).fetchall() if name
    }
    total = sum(counts.values())
    actual = queries.approx_frequent_owners(spark, large_dir).collect()
    assert {name for name, n in counts.items() if n >= total / 1000} <= {
        row[0] for row in actual
    }
    for name, estimate, named_sales in actual:
        assert named_sales == total and counts[name] >= total / 2000
        assert abs(estimate - counts[name]) <= total / 2000


def test_stratified_sample_returns_full_rows_for_every_land_use(spark, awkward_dir):
    sales = queries.raw_sales(spark, awkward_dir).collect()
    sample = queries.review_sample(spark, awkward_dir).collect()
    assert {row[:-1] for row in sample} <= set(map(tuple, sales))
    for land_use in {row.landuse for row in sales}:
        stratum_size = sum(row.landuse == land_use for row in sales)
        assert [row.stratum_rows for row in sample if row.landuse == land_use] == [
            stratum_size
        ] * min(stratum_size, 50)


def test_deduplicates_unicode_variants_in_non_latin_scripts(spark, database):
    variant_pairs = [
        ("آب", "ا\u0653ب"),
        ("שָׁלוֹם", "שלום"),
        ("ᾳ", "α"),
        ("№ 5", "No 5"),
        ("カ", "か"),
    ]
    sales = [
        make_sale(10 * pair_index + n, propertyaddress=address)
        for pair_index, variants in enumerate(variant_pairs)
        for n, address in enumerate(variants)
    ]
    clean_df = cleaning.run_cleaning(
        make_dataframe(spark, "property_sales", sales), database
    ).table
    assert ids(clean_df) == [0, 10, 20, 30, 40]


def test_load_summary_includes_every_input_file(spark, tmp_path):
    for name, text in {
        "1.csv": "h\n1,A",
        "2.csv": "",
        "_north.csv": "h\n2,A\n1,B",
    }.items():
        (tmp_path / name).write_text(text)
    summary_df = loading.summarize_load(spark, str(tmp_path)).select(
        "file_name", "loaded", "repeated"
    )
    assert rows(summary_df) == [("1.csv", 1, 0), ("2.csv", 0, 0), ("_north.csv", 1, 1)]


@pytest.fixture
def cleaned(spark):
    return lambda *sales: materialize(
        cleaning.standardize(make_dataframe(spark, "property_sales", sales))
    )


def test_city_prices_aggregate_by_city_and_year(cleaned):
    clean_df = cleaned(
        make_sale(1, saleprice=100, soldasvacant="y"),
        make_sale(2, saleprice=300, propertyaddress="2 ELM RD,älton"),
        make_sale(3, saleprice=300, saledate="May 1, 2020"),
        make_sale(4, saleprice=-5),
        make_sale(5, propertyaddress="NO CITY"),
    )
    assert rows(market.city_prices(clean_df)) == [
        ("ALTON", 2019, 2, 400, 200.0, 0.5, None),
        ("ALTON", 2020, 1, 300, 300.0, 0.0, 0.5),
    ]


def test_deed_prices_are_allocated_across_parcels(cleaned):
    deeds = [("A", "D1", 100), ("B", "d1", 300), ("A", "D2", 100), ("B", "D2", None)]
    deeds += [("A", "D3", 1), ("a", "D3", 1)]
    sales = [
        make_sale(n, parcel, legalreference=deed, totalvalue=value)
        for n, (parcel, deed, value) in enumerate(deeds)
    ]
    assert rows(market.allocate_deed_prices(cleaned(*sales))) == [
        (0, 0, 2, 1000, 250.0),
        (1, 0, 2, 1000, 750.0),
        (2, 2, 2, 1000, 500.0),
        (3, 2, 2, 1000, 500.0),
    ]


def test_absentee_owners_are_counted_per_city(cleaned):
    clean_df = cleaned(
        make_sale(1, "A", owneraddress="1 oak st,alton,ZQ", saledate="May 1, 2020"),
        make_sale(2, "A", owneraddress="9 FAR RD, BRILL, ZQ"),
        make_sale(3, "B", owneraddress="9 FAR RD, BRILL, ZQ"),
        make_sale(4, "C", owneraddress="2 ELM RD, ALTON, ZQ"),
        make_sale(5, "D"),
    )
    (city_row,) = market.absentee_owners(clean_df).collect()
    assert city_row == ("ALTON", 4, 1, 1, 1, 1, pytest.approx(2 / 3))


def test_detects_low_and_high_price_outliers(cleaned):
    prices = [99, 100, 10_000, 10_001] + [1000] * market.OUTLIER_MIN_SALES
    sales = [
        make_sale(n, landuse="HOUSE", saleprice=price) for n, price in enumerate(prices)
    ]
    assert rows(
        market.find_price_outliers(
            cleaned(*sales, make_sale(-1, landuse="RARE", saleprice=1))
        )
    ) == [
        (0, "HOUSE", 2019, 99, 1000.0, 1000.0, "low"),
        (3, "HOUSE", 2019, 10_001, 1000.0, 1000.0, "high"),
    ]


def test_detects_conflicting_addresses_within_parcel(spark, tmp_path):
    raw_addresses = ["", "9 ELM RD", "1 Oak St", "1 OAK ST"]
    sales = [
        make_sale(n, propertyaddress=address) for n, address in enumerate(raw_addresses)
    ]
    data_dir = write_tables(
        tmp_path, property_sales=[*sales, make_sale(8, "B"), make_sale(9, "B")]
    )
    assert rows(queries.parcel_address_conflicts(spark, data_dir)) == [
        (1, "A", "9 ELM RD", 2, 1, "1 Oak St", 2, False)
    ]


def test_history_supports_point_in_time_queries(spark, database):
    changes = [
        make_change(1, make_sale(1)),
        make_change(2, make_sale(1, "a")),
        make_change(3, make_sale(1), withdrawn=True),
    ]
    changes += [
        make_change(4, make_sale(2), withdrawn=True),
        make_change(5, make_sale(1, "a")),
        changes[1],
    ]
    raw_df = make_dataframe(spark, "property_sales", [make_sale(1)])
    history_df = history.store_history(
        raw_df, make_dataframe(spark, "property_changes", changes), database
    )
    assert rows(
        history_df.select(
            "version_no", "parcelid", "valid_from", "valid_to", "ended_by"
        )
    ) == [
        (1, "A", None, 2, "correction"),
        (2, "a", 2, 3, "withdrawal"),
        (3, "a", 5, None, None),
    ]
    snapshots = [
        rows(history.sales_as_of(history_df, change_id).select("parcelid"))
        for change_id in (1, 2, 3, 5)
    ]
    assert snapshots == [[("A",)], [("a",)], [], [("a",)]]


def test_persistent_function_is_available_in_new_session(spark, raw, database):
    origins.publish_sales(raw.limit(0), database)
    origins.publish_sales(raw, database)
    origins_df = origins.buyer_origins(spark.newSession(), database)
    assert rows(origins_df) == [(None, None, 8, 8000), (None, "BRILL", 1, 1000)]
