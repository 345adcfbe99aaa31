"""A quarterly repeat-sales price index, following Bailey, Muth and Nourse (1963).

Only resales of the same parcel are compared, so the index is unaffected by changes in the mix of
properties sold. Spark aggregates all resales to one row per pair of quarters. The resulting
least-squares problem has one unknown per quarter, regardless of the number of sales.
"""

import datetime
import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, log, struct, year

from tallyhouse.functions.matching import folded
from tallyhouse.operators import scans
from tallyhouse.plans.property.market import filter_priced_sales
from tallyhouse.sources.tables import create_small_table
from tallyhouse.sources.workspace import materialize

# Resales whose prices differ by more than this factor are not comparable.
MAX_PRICE_FACTOR = 5

_RESULT_SCHEMA = "quarter_start date, pair_count bigint, price_index double"


def fit_quarterly_index(clean_sales: DataFrame) -> DataFrame:
    """Fit the index for every quarter that resales connect to the earliest one (base 100)."""
    quarter_pairs = _aggregate_quarter_pairs(clean_sales).toArrow()
    if quarter_pairs.num_rows == 0:
        return create_small_table(clean_sales.sparkSession, [], _RESULT_SCHEMA)

    earlier, later, resale_counts, log_ratio_sums = (
        values.to_numpy() for values in quarter_pairs.columns
    )
    quarters = _find_connected_quarters(earlier, later)
    is_connected = np.isin(earlier, quarters)
    start = np.searchsorted(quarters, earlier[is_connected])
    end = np.searchsorted(quarters, later[is_connected])

    normal_matrix = np.zeros((len(quarters), len(quarters)))
    rhs = np.zeros(len(quarters))
    normal_matrix[start, end] = normal_matrix[end, start] = -resale_counts[is_connected]
    pair_counts = -normal_matrix.sum(axis=1)
    np.fill_diagonal(normal_matrix, pair_counts)
    np.add.at(rhs, end, log_ratio_sums[is_connected])
    np.subtract.at(rhs, start, log_ratio_sums[is_connected])
    log_levels = np.append(0.0, np.linalg.solve(normal_matrix[1:, 1:], rhs[1:]))

    rows = [
        (
            datetime.date(quarter // 4, quarter % 4 * 3 + 1, 1),
            int(count),
            100 * math.exp(log_level),
        )
        for quarter, count, log_level in zip(
            quarters.tolist(), pair_counts, log_levels, strict=True
        )
    ]
    return create_small_table(clean_sales.sparkSession, rows, _RESULT_SCHEMA)


def _aggregate_quarter_pairs(clean_sales: DataFrame) -> DataFrame:
    """Count resales and sum their log price ratios for each (earlier, later) pair of quarters."""
    quarter = (year("newsaledate") * 4 + F.quarter("newsaledate") - 1).alias("quarter")
    sale = struct(quarter, col("saleprice").cast("bigint").alias("price")).alias("sale")
    valid_sales = filter_priced_sales(clean_sales).filter(col("parcelid") != "")
    sales = valid_sales.select(
        folded("parcelid").alias("parcel"), "newsaledate", "uniqueid", sale
    )
    resales = scans.scan_in_order(
        materialize(sales, "priced-sales"),
        ["parcel"],
        ["newsaledate", "uniqueid"],
        {"before": scans.previous_value("sale")},
    )
    prev_price = col("before.price")
    price = col("sale.price")
    return (
        resales.filter(col("before.quarter") != col("sale.quarter"))
        .filter(
            greatest(prev_price, price) <= MAX_PRICE_FACTOR * least(prev_price, price)
        )
        .groupBy(
            col("before.quarter").alias("earlier"), col("sale.quarter").alias("later")
        )
        .agg(
            F.count("*").alias("pairs"), F.sum(log(price / prev_price)).alias("growth")
        )
    )


def _find_connected_quarters(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Return the sorted quarters reachable from the earliest one through resale pairs."""
    visited = earlier.min(keepdims=True)
    while True:
        is_incident = np.isin(earlier, visited) | np.isin(later, visited)
        expanded = np.union1d(earlier[is_incident], later[is_incident])
        if len(expanded) == len(visited):
            return visited
        visited = expanded
