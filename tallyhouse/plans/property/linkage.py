"""Record linkage for sales: near duplicates, misspelled names and buyer networks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    regexp_replace,
    trim,
    unix_date,
    upper,
)

from tallyhouse.functions.matching import folded
from tallyhouse.functions.numbers import positive_or_null, total
from tallyhouse.functions.text import empty_to_null
from tallyhouse.operators.components import build_star_edges, with_components
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.proximity import Axis, find_earlier_neighbours
from tallyhouse.operators.sketches import frequent_values
from tallyhouse.operators.spelling import suggest_corrections
from tallyhouse.plans.property.market import filter_priced_sales
from tallyhouse.sources.workspace import materialize


def find_near_duplicates(
    clean: DataFrame, max_days: int = 31, max_percent: int = 1
) -> DataFrame:
    """Find sales that match a lower-id sale on parcel and deed, within date and price tolerances.

    Deeds are compared on alphanumeric characters only. Prices may differ by up to ``max_percent``
    of the higher price. Matching is pairwise, not transitive.
    """
    sales = filter_priced_sales(clean).select(
        "uniqueid",
        folded("parcelid").alias("parcel"),
        empty_to_null(
            upper(regexp_replace("legalreference", "[^A-Za-z0-9]+", ""))
        ).alias("deed"),
        unix_date("newsaledate").alias("day"),
        col("saleprice").cast("bigint").alias("price"),
    )
    day = col("day")
    price = col("price")
    min_price_percent = 100 - max_percent
    matches = find_earlier_neighbours(
        materialize(sales, "deed-codes"),
        ["parcel", "deed"],
        "uniqueid",
        Axis(day, day - max_days, day + max_days),
        Axis(
            price,
            ceil(price * min_price_percent / 100),
            floor(price * 100 / min_price_percent),
        ),
    )
    return matches.select(
        "uniqueid",
        "match_id",
        "match_count",
        col("x_gap").cast("int").alias("days_apart"),
        col("y_gap").alias("price_gap"),
    )


def owner_names(raw: DataFrame) -> DataFrame:
    """Return the trimmed, uppercased owner_name of every sale that has one."""
    return raw.select(upper(trim("ownername")).alias("owner_name")).filter(
        "owner_name <> ''"
    )


def suggest_name_corrections(raw: DataFrame) -> DataFrame:
    """Suggest the best correction for each owner name one edit away from a more frequent name."""
    name_counts = (
        owner_names(raw).groupBy("owner_name").agg(count("*").alias("name_count"))
    )
    return suggest_corrections(
        materialize(name_counts, "names"), "owner_name", "name_count"
    )


def frequent_owners(raw: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return buyers named on roughly ``min_share`` or more of the sales, with approximate counts."""
    frequent_names = frequent_values(owner_names(raw), "owner_name", min_share)
    return frequent_names.toDF("owner_name", "approx_sales", "named_sales")


def group_related_sales(raw: DataFrame) -> DataFrame:
    """Group sales into connected components linked by shared parcels or deeds."""
    link_keys = raw.select(
        "uniqueid", _link_key("parcelid"), _link_key("legalreference")
    )
    parcels = link_keys.groupBy("parcelid").agg(F.min("uniqueid").alias("first_sale"))
    # Collapse each parcel's sales into one node, so edges are only needed for shared deeds.
    sales = materialize(
        skew_join(link_keys, parcels, ["parcelid"], "uniqueid", "left").select(
            "uniqueid",
            "legalreference",
            coalesce("first_sale", "uniqueid").alias("node"),
            (col("first_sale") == col("uniqueid")).alias("opens_parcel"),
        ),
        "parcel-nodes",
    )
    edges = build_star_edges(sales, "node", "legalreference", "uniqueid")
    sale_components = with_components(
        sales.drop("legalreference"), "node", edges, "uniqueid"
    )
    sale_components = materialize(sale_components, "sale-groups")
    component_stats = sale_components.groupBy("component").agg(
        F.min("uniqueid").alias("group_id"),
        count("*").alias("group_sales"),
        count_if("opens_parcel").alias("group_parcels"),
    )
    return skew_join(
        sale_components, component_stats, ["component"], "uniqueid"
    ).select("uniqueid", "group_id", "group_sales", "group_parcels")


def find_buyer_networks(raw: DataFrame) -> DataFrame:
    """Find connected components of two or more owner names linked by name or mailing address."""
    name_col = "ownername"
    address_col = "owneraddress"
    trimmed = raw.withColumns(
        {name_col: trim(name_col), address_col: trim(address_col)}
    )
    identities = (
        trimmed.filter((col(name_col) != "") & (col(address_col) != ""))
        .groupBy(
            folded(name_col).alias(name_col), folded(address_col).alias(address_col)
        )
        .agg(
            F.min("uniqueid").alias("node"),
            count("*").alias("sales"),
            total(positive_or_null("saleprice")).alias("spent"),
        )
    )
    identities = materialize(identities, "identities")
    name_edges, address_edges = (
        build_star_edges(identities, "node", c, "node") for c in (name_col, address_col)
    )
    networks = (
        with_components(identities, "node", name_edges.union(address_edges), "node")
        .groupBy("component")
        .agg(
            F.min("node").alias("network_id"),
            count_distinct(name_col).alias("name_count"),
            count_distinct(address_col).alias("address_count"),
            F.sum("sales").alias("sale_count"),
            F.sum("spent").alias("total_price"),
        )
    )
    return networks.filter(col("name_count") > 1).drop("component")


def _link_key(col_name: str) -> Column:
    return folded(empty_to_null(col_name)).alias(col_name)
