"""Market analytics on clean sales: holding periods, prices, deeds and absentee owners."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    struct,
    trim,
    when,
)

from tallyhouse.functions.matching import folded
from tallyhouse.functions.numbers import positive_or_null, safe_divide
from tallyhouse.functions.text import empty_to_null
from tallyhouse.operators import scans
from tallyhouse.operators.duplicates import dedupe_keep_first
from tallyhouse.operators.joins import lookup_join, skew_join
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.sources.workspace import materialize
from tallyhouse.tuning import add_optimization_barrier

OUTLIER_FACTOR = 10
OUTLIER_MIN_SALES = 20

_OWNER_CLASSES = ("unknown_owner", "other_city", "same_city", "resident")


def filter_priced_sales(clean: DataFrame) -> DataFrame:
    """Return the sales that have a date and a positive price."""
    return clean.filter(col("newsaledate").isNotNull() & (col("saleprice") > 0))


def sale_chains(clean: DataFrame) -> DataFrame:
    """Number each parcel's dated sales chronologically and add holding periods and price ratios."""
    output_cols = ["uniqueid", "parcelid", "ownername", "newsaledate", "saleprice"]
    dated = clean.dropna(subset="newsaledate").select(
        *output_cols, folded("parcelid").alias("parcel")
    )
    sequenced = scans.scan_in_order(
        materialize(dated, "dated-sales"),
        ["parcel"],
        ["newsaledate", "uniqueid"],
        {
            "sale_no": scans.row_number(),
            "held_until": scans.next_value("newsaledate"),
            "previous_date": scans.previous_value("newsaledate"),
            "previous_price": scans.previous_value(positive_or_null("saleprice")),
        },
    )
    return sequenced.select(
        *output_cols,
        "sale_no",
        "held_until",
        datediff("newsaledate", "previous_date").alias("days_since_previous"),
        "previous_price",
        safe_divide(positive_or_null("saleprice"), "previous_price").alias(
            "price_ratio"
        ),
    )


def city_prices(clean: DataFrame) -> DataFrame:
    """Compute sale count, total and exact median price, and vacant land share per city and year.

    Addresses without a comma have no city and are excluded. median_change is year over year.
    """
    city = trim("newpropertycity")
    has_city = (city != "") & (col("newpropertycity") != col("newpropertyaddress"))
    sales_with_city = (
        filter_priced_sales(clean).filter(has_city).withColumn("city", city)
    )
    sales = materialize(
        sales_with_city.select(
            "city",
            folded("city").alias("city_key"),
            F.year("newsaledate").alias("sale_year"),
            "saleprice",
            (folded("soldasvacant") == "YES").alias("vacant"),
        ),
        "city-sales",
    )
    group_keys = ["city_key", "sale_year"]
    totals = sales.groupBy(*group_keys).agg(
        F.min("city").alias("city"),
        count("*").alias("sale_count"),
        F.sum("saleprice").alias("total_price"),
        count_if("vacant").alias("vacant"),
    )
    summary = totals.join(
        exact_quantiles(sales, group_keys, "saleprice", {"median_price": 0.5}),
        group_keys,
    )
    city_window = Window.partitionBy("city_key")
    prior_year_median = F.max("median_price").over(
        city_window.orderBy("sale_year").rangeBetween(-1, -1)
    )
    return summary.select(
        F.min("city").over(city_window).alias("city"),
        "sale_year",
        "sale_count",
        "total_price",
        "median_price",
        safe_divide("vacant", "sale_count").alias("vacant_share"),
        (safe_divide("median_price", prior_year_median) - 1).alias("median_change"),
    )


def allocate_deed_prices(clean: DataFrame) -> DataFrame:
    """Allocate each multi-parcel deed's price across its rows to avoid double counting.

    The price is prorated by assessed value if every row has one, and split equally otherwise.
    """
    deed_keys = ["deed", "newsaledate", "saleprice"]
    match_keys = {"deed": folded("legalreference"), "parcel": folded("parcelid")}
    sales_with_deed = (
        filter_priced_sales(clean)
        .dropna(subset="legalreference")
        .withColumns(match_keys)
    )
    assessed_value = positive_or_null("totalvalue").alias("value")
    sales = materialize(
        sales_with_deed.select("uniqueid", *deed_keys, "parcel", assessed_value),
        "deed-sales",
    )
    deeds = sales.groupBy(*deed_keys).agg(
        F.min("uniqueid").alias("deed_id"),
        count_distinct("parcel").alias("parcel_count"),
        count("*").alias("rows"),
        count("value").alias("valued_rows"),
        F.sum("value").alias("deed_value"),
    )
    multi_parcel_sales = skew_join(
        sales, deeds.filter(col("parcel_count") > 1), deed_keys, "uniqueid"
    )
    all_assessed = col("valued_rows") == col("rows")
    share = when(all_assessed, safe_divide("value", "deed_value")).otherwise(
        1 / col("rows")
    )
    return multi_parcel_sales.select(
        "uniqueid",
        "deed_id",
        "parcel_count",
        col("saleprice").alias("deed_price"),
        (col("saleprice") * share).alias("allocated_price"),
    )


def absentee_owners(clean: DataFrame) -> DataFrame:
    """Count parcels per city by owner residency, based on the latest buyer's mailing address."""
    newest_first = [desc("newsaledate"), desc("uniqueid")]
    dated = clean.dropna(subset="newsaledate")
    latest_sales = dedupe_keep_first(dated, ["parcelid"], newest_first, folded)
    address_cols = {
        "street": "newpropertyaddress",
        "town": "newpropertycity",
        "mail_street": "newowneraddress",
        "mail_town": "newownercity",
    }
    parcels = latest_sales.select(
        trim("newpropertycity").alias("city"),
        *[
            folded(empty_to_null(trim(source))).alias(name)
            for name, source in address_cols.items()
        ],
    )
    street, town, mail_street, mail_town = map(col, address_cols)
    owner_class = (
        when(
            street.isNull() | mail_street.isNull() | mail_town.isNull(), "unknown_owner"
        )
        .when(town != mail_town, "other_city")
        .when(street != mail_street, "same_city")
        .otherwise("resident")
    )
    city_counts = (
        add_optimization_barrier(parcels)
        .filter(town.isNotNull() & ~town.eqNullSafe(street))
        .withColumn("owner_class", owner_class)
        .groupBy(town)
        .agg(
            F.min("city").alias("city"),
            count("*").alias("parcels"),
            *[
                count_if(col("owner_class") == name).alias(name)
                for name in _OWNER_CLASSES
            ],
        )
    )
    absentee_count = col("other_city") + col("same_city")
    absentee_share = safe_divide(absentee_count, col("parcels") - col("unknown_owner"))
    return city_counts.drop("town").withColumn("absentee_share", absentee_share)


def find_price_outliers(clean: DataFrame) -> DataFrame:
    """Find sales priced below a tenth of the lower quartile or above ten times the upper quartile.

    Quartiles are computed per land use and year. Groups with fewer than ``OUTLIER_MIN_SALES``
    sales are skipped.
    """
    year = F.year("newsaledate").alias("sale_year")
    group_key = struct(year, folded("landuse").alias("use")).alias("peers")
    dated = clean.dropna(subset=["newsaledate", "saleprice"])
    sales = materialize(
        dated.select("uniqueid", "landuse", "saleprice", group_key), "priced-sales"
    )
    quartiles = exact_quantiles(
        sales, ["peers"], "saleprice", {"p25": 0.25, "p75": 0.75}
    )
    bounds = materialize(
        quartiles.filter(col("value_count") >= OUTLIER_MIN_SALES), "quartiles"
    )
    price = col("saleprice").cast("double")
    outlier_side = when(price * OUTLIER_FACTOR < col("p25"), "low").when(
        price > col("p75") * OUTLIER_FACTOR, "high"
    )
    return (
        lookup_join(sales, bounds, ["peers"], "uniqueid")
        .withColumn("side", outlier_side)
        .dropna(subset="side")
        .select(
            "uniqueid", "landuse", "peers.sale_year", "saleprice", "p25", "p75", "side"
        )
    )
