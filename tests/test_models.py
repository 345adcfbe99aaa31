"""Tests that evaluate models on held-out data. The owners and sales built here are synthetic."""

import collections
import datetime
import itertools
import random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tallyhouse.models import (
    clusters,
    forecast,
    owners,
    price_index,
    queries,
    valuation,
)
from tallyhouse.plans.property.cleaning import clean_sales
from tallyhouse.sources.tables import load_table
from tallyhouse.sources.workspace import materialize
from tests.builders import make_dataframe, make_order_line, make_sale
from tests.compare import assert_same_rows, connect_duckdb, rows

ASSESSOR_COLUMNS = ["totalvalue", "landvalue", "buildingvalue", "acreage", "bedrooms"]
VALUATION_FUNCTIONS = [
    valuation.predict_prices,
    valuation.estimate_assessments,
    valuation.predict_vacancy,
]


@pytest.fixture(scope="module")
def clean(spark, medium_dir):
    return materialize(clean_sales(load_table(spark, medium_dir, "property_sales")))


@pytest.mark.parametrize(
    ("model", "hidden", "allowed"),
    [
        (valuation.predict_prices, {"saleprice": "sign(saleprice) * 77"}, 0.6),
        (valuation.estimate_assessments, dict.fromkeys(ASSESSOR_COLUMNS, "5"), 0.6),
        (valuation.predict_vacancy, {"soldasvacant": "'Yes'"}, 0.7),
    ],
)
def test_models_beat_baseline_without_target_leakage(clean, model, hidden, allowed):
    fitted = model(clean)
    errors = fitted.errors.first()
    predictions = rows(fitted.predictions)
    assert errors.rows > 500 and errors.model_error <= allowed * errors.baseline_error
    assert all(0 <= predicted < 2**32 for _, _, predicted in predictions)

    for name, mask_expr in hidden.items():
        masked_col = expr(f"if(newsaledate >= '2024-01-01', {mask_expr}, {name})")
        clean = clean.withColumn(name, masked_col.cast(clean.schema[name].dataType))
    masked_predictions = rows(model(clean).predictions)
    assert_same_rows(
        [row[::2] for row in masked_predictions], [row[::2] for row in predictions]
    )


@pytest.mark.parametrize("model", VALUATION_FUNCTIONS)
def test_models_with_one_or_no_training_row(spark, model):
    holdout_sale = make_sale(
        2,
        "B",
        saledate="May 1, 2024",
        landuse="UNSEEN",
        acreage=float("nan"),
        bedrooms=-1,
    )
    sales = [make_sale(1, totalvalue=1000, soldasvacant="Y"), holdout_sale]
    sales_df = materialize(clean_sales(make_dataframe(spark, "property_sales", sales)))
    expected = 1 if model is valuation.predict_vacancy else 1000
    assert [row[2] for row in rows(model(sales_df).predictions)] == [
        pytest.approx(expected)
    ]
    assert [
        row[2] for row in rows(model(sales_df.filter("uniqueid = 2")).predictions)
    ] == [None]


def test_price_index_matches_least_squares_solution(clean):
    def get_quarter(sale):
        return sale.newsaledate.replace(
            month=(sale.newsaledate.month - 1) // 3 * 3 + 1, day=1
        )

    valid_sales = clean.filter(
        "saleprice > 0 AND newsaledate IS NOT NULL AND parcelid <> ''"
    ).collect()
    valid_sales.sort(
        key=lambda sale: (sale.parcelid.upper(), sale.newsaledate, sale.uniqueid)
    )
    pairs = [
        (get_quarter(a), get_quarter(b), np.log(b.saleprice / a.saleprice))
        for a, b in itertools.pairwise(valid_sales)
        if a.parcelid.upper() == b.parcelid.upper()
        and get_quarter(a) != get_quarter(b)
        and max(a.saleprice, b.saleprice) <= 5 * min(a.saleprice, b.saleprice)
    ]
    quarters = sorted({q for pair in pairs for q in pair[:2]})
    design_matrix = np.array(
        [[(q == end) - (q == start) for q in quarters] for start, end, _ in pairs]
    )
    log_levels = np.linalg.lstsq(
        design_matrix[:, 1:], [log_return for *_, log_return in pairs]
    )[0]
    expected = zip(
        quarters,
        abs(design_matrix).sum(axis=0),
        100 * np.exp([0, *log_levels]),
        strict=True,
    )
    assert_same_rows(price_index.fit_quarterly_index(clean).collect(), list(expected))


def test_price_index_excludes_disconnected_quarters(table):
    sales = [("A", 2015, 100), ("a", 2017, 200), ("B", 2016, 100), ("B", 2017, 400)]
    sales += [("C", 2020, 100), ("C", 2021, 100), ("D", 2017, 100), ("D", 2020, 501)]
    sales_df = table(
        "uniqueid int, parcelid string, newsaledate date, saleprice int",
        [
            (n, p, datetime.date(year, 2, 1), price)
            for n, (p, year, price) in enumerate(sales)
        ],
    )
    actual = [
        (day.year, *rest)
        for day, *rest in price_index.fit_quarterly_index(sales_df).collect()
    ]
    assert_same_rows(actual, [(2015, 1, 100.0), (2016, 1, 50.0), (2017, 2, 200.0)])


def test_forecast_explains_most_of_the_variance(spark, large_dir):
    result_pdf = queries.hourly_demand_forecast(spark, large_dir).toPandas()
    assert (
        len(result_pdf) == result_pdf.shop_id.nunique() * 28 * 24
        and (result_pdf.forecast_units >= 0).all()
    )
    for keys in (["order_hour"], ["order_date", "order_hour"]):
        totals = result_pdf.groupby(keys)[["actual_units", "forecast_units"]].sum()
        mse = ((totals.actual_units - totals.forecast_units) ** 2).mean()
        assert mse <= 0.5 * totals.actual_units.var(ddof=0)


def test_forecast_captures_weekly_seasonality_and_ignores_holdout_data(spark):
    days = [datetime.date(2023, 8, 1) + datetime.timedelta(n) for n in range(458)]
    history = [
        make_order_line(n, f"{day} 18:30:00", quantity=8 if day.weekday() == 4 else 1)
        for n, day in enumerate(days)
        if (day.month, day.day) != (11, 6)
    ]
    holdout = [
        make_order_line(900, "2024-11-01 18:00:00", quantity=500),
        make_order_line(901, "2024-11-02 09:00:00", shop_id=2),
    ]
    lines_df = make_dataframe(spark, "order_lines", history + holdout)
    predictions_df = forecast.forecast_demand(lines_df, days=7).predictions
    assert predictions_df.count() == 7 * 24
    evening_rows = rows(predictions_df.filter("order_hour = 18"))
    assert [row[3] for row in evening_rows] == [500, 0, 0, 0, 0, 0, 0]
    assert [row[4] for row in evening_rows] == pytest.approx(
        [8, 1, 1, 1, 1, 0, 1], rel=0.05
    )


def test_shop_clusters_converge_with_low_within_cluster_variance(spark, medium_dir):
    profiles = collections.defaultdict(lambda: np.zeros(24))
    for shop, hour, quantity in connect_duckdb(medium_dir).execute("""
        SELECT shop_id, order_time[:2]::INTEGER, quantity FROM order_lines
        WHERE shop_id NOTNULL AND quantity > 0 AND order_time ~ '([01].|2[0-3]):[0-5].:[0-5].'
    """).fetchall():
        profiles[shop][hour] += quantity
    shares = {
        shop: hourly_units / hourly_units.sum()
        for shop, hourly_units in profiles.items()
    }
    actual = queries.shop_demand_clusters(spark, medium_dir).collect()
    members = collections.defaultdict(list)
    for row in actual:
        members[row.cluster_id].append(row.shop_id)
    centroids = {
        c: np.mean([shares[shop] for shop in shops], axis=0)
        for c, shops in members.items()
    }
    assert len(members) == 4 and all(c == min(shops) for c, shops in members.items())
    for shop, units, peak_hour, cluster, distance in actual:
        assert (units, peak_hour) == (profiles[shop].sum(), profiles[shop].argmax())
        assert distance == pytest.approx(
            np.linalg.norm(shares[shop] - centroids[cluster])
        )
        min_distance = min(
            np.linalg.norm(shares[shop] - centroid) for centroid in centroids.values()
        )
        assert distance <= min_distance + 0.01
    total_sum_of_squares = np.var(list(shares.values()), axis=0).sum() * len(shares)
    assert (
        len(actual) == len(shares)
        and sum(row.distance**2 for row in actual) <= total_sum_of_squares / 2
    )


def test_cluster_count_is_limited_by_distinct_profiles(spark):
    lines = [
        make_order_line(1),
        make_order_line(2, shop_id=2, quantity=9),
        make_order_line(3, "2024-03-01 19:00:00", shop_id=3),
    ]
    result_df = clusters.cluster_shops(make_dataframe(spark, "order_lines", lines))
    assert rows(result_df) == [
        (1, 1, 12, 1, 0.0),
        (2, 9, 12, 1, 0.0),
        (3, 1, 19, 3, 0.0),
    ]


def test_resolve_owners_handles_typos_co_owners_and_address_changes(spark):
    rng = random.Random(5)

    def make_word():
        return "".join(rng.choices("ABCDEFGHIKLMNOPRSTUV", k=7))

    def make_address():
        return f"{rng.randint(1, 999)} {make_word()} STREET, ALTON, ZQ"

    common_names = [make_word() for _ in range(25)]
    people = [(f"{make_word()}, {make_word()}", make_address()) for _ in range(300)]
    people += [(f"{make_word()}, {make_word()}", address) for _, address in people[:30]]
    mentions = [(owner, *person) for owner, person in enumerate(people)]
    for owner, (name, address) in enumerate(people[:150]):
        typo = name[:3] + "X" + name[4:]
        variants = [
            (typo, address.replace("STREET,", "St")),
            (f"{name} & {make_word()}, {make_word()}", address),
            (name.title().replace(",", "") + " ET AL", make_address()),
            (name, None),
            (name[:-2] + name[-1] + name[-2], address),
        ]
        mentions += [(owner, name, address), (owner, *variants[owner % 5])]
    # Add unrelated owners whose first and last names come from a small pool, so names often collide.
    mentions += [
        (1000 + n, ", ".join(rng.sample(common_names, 2)), make_address())
        for n in range(500)
    ]

    sales = [
        make_sale(n, ownername=name, owneraddress=address)
        for n, (_, name, address) in enumerate(mentions)
    ]
    actual = owners.resolve_owners(
        make_dataframe(spark, "property_sales", [*sales, make_sale(9999)])
    ).collect()
    owner_ids = {row.uniqueid: row.owner_id for row in actual}
    assert sorted(owner_ids) == list(range(len(actual))) == list(range(len(mentions)))
    pairs = list(itertools.combinations(owner_ids, 2))
    true_pairs = {(a, b) for a, b in pairs if mentions[a][0] == mentions[b][0]}
    predicted_pairs = {(a, b) for a, b in pairs if owner_ids[a] == owner_ids[b]}
    assert len(true_pairs & predicted_pairs) >= 0.97 * len(true_pairs)
    assert len(true_pairs & predicted_pairs) >= 0.97 * len(predicted_pairs)
    assert {(r.owner_name, r.owner_sales) for r in actual if r.owner_id == 0} == {
        (people[0][0], 3)
    }


def test_resolve_owners_matches_typos_within_household_regardless_of_id_order(spark):
    name_orders = itertools.permutations(["ANNA", "DANIEL", "DANEIL"])
    surnames = ["KOVACS", "BRANDT", "MOREAU", "OKAFOR", "SILVEIRA", "TANAKA"]
    sales = [
        make_sale(
            10 * house_no + n,
            ownername=f"{surname}, {given_name}",
            owneraddress=f"{house_no} OAK ST, ALTON",
        )
        for house_no, (surname, given_names) in enumerate(
            zip(surnames, name_orders, strict=True), 1
        )
        for n, given_name in enumerate(given_names)
    ]
    resolved_df = owners.resolve_owners(make_dataframe(spark, "property_sales", sales))
    owner_ids = dict(resolved_df.select("ownername", "owner_id").collect())
    for surname in surnames:
        assert (
            owner_ids[f"{surname}, DANEIL"]
            == owner_ids[f"{surname}, DANIEL"]
            != owner_ids[f"{surname}, ANNA"]
        )
