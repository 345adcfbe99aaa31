"""Multiplicative forecast of hourly pizza demand per shop, with one aggregate per factor.

    forecast = the shop's recent daily level
             x the shop's share of daily demand in that hour
             x the chain's day-of-week factor
             x the chain's seasonal factor, from the same weeks a year earlier

Dates with no sales across the whole chain a year earlier are treated as annual closures.
"""

import datetime
import statistics

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    least,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from tallyhouse.functions.dates import hour_of_day
from tallyhouse.functions.numbers import total
from tallyhouse.models.evaluation import EvaluationResult, mean_squared_error
from tallyhouse.plans.orders.measures import units
from tallyhouse.sources.workspace import materialize

FORECAST_START_DATE = datetime.date(2024, 11, 1)
HORIZON_DAYS = 28

_HOURS = range(24)
_LEVEL_DAYS = 56
_SEASONAL_LAG_DAYS = 364


def forecast_demand(
    lines: DataFrame,
    start_date: datetime.date = FORECAST_START_DATE,
    days: int = HORIZON_DAYS,
) -> EvaluationResult:
    """Forecast hourly demand per shop for ``days`` days, using only lines before ``start_date``.

    The output includes actual units for comparison. The baseline spreads the daily level evenly
    across all hours.
    """
    keys = ["shop_id", "day", "order_hour"]
    sold_lines = lines.filter(col("quantity") > 0).withColumns(
        {
            "day": datediff("order_date", lit(start_date)),
            "order_hour": hour_of_day("order_time"),
        }
    )
    hourly = materialize(
        sold_lines.dropna(subset=keys).groupBy(*keys).agg(units()), "hourly"
    )
    history = hourly.filter(col("day") < 0)

    day_factors = _compute_day_factors(history, start_date, days)
    grid = (
        _build_shop_profiles(history)
        .select("*", posexplode(lit(day_factors)).alias("day", "lift"))
        .select("*", posexplode("shares").alias("order_hour", "share"))
        .join(hourly.filter(col("day").between(0, days - 1)), keys, "left")
    )
    forecast = grid.select(
        "shop_id",
        date_add(lit(start_date), col("day")).alias("order_date"),
        "order_hour",
        zeroifnull("units").alias("actual_units"),
        (col("level") * col("share") * col("lift")).alias("forecast_units"),
        "level",
    )
    baseline = col("level") / len(_HOURS)
    errors = mean_squared_error(forecast, "actual_units", "forecast_units", baseline)
    return EvaluationResult(forecast.drop("level"), errors)


def hourly_shares() -> Column:
    """Aggregate order_hour and units into a 24-element array of each hour's share of units."""
    units_by_hour = [
        total(when(col("order_hour") == hour, col("units"))) for hour in _HOURS
    ]
    return array(*[hour_units / F.sum("units") for hour_units in units_by_hour])


def _build_shop_profiles(history: DataFrame) -> DataFrame:
    recent_units = total(when(col("day") >= -_LEVEL_DAYS, col("units")))
    recent_days = least(-F.min("day"), lit(_LEVEL_DAYS))
    return history.groupBy("shop_id").agg(
        (recent_units / recent_days).alias("level"), hourly_shares().alias("shares")
    )


def _compute_day_factors(
    history: DataFrame, start_date: datetime.date, days: int
) -> list[float]:
    """Return the chain's expected sales on each forecast day, relative to its recent daily level."""
    last_year = history.filter(col("day") >= -_SEASONAL_LAG_DAYS - _LEVEL_DAYS)
    daily_sales = dict(last_year.groupBy("day").agg(F.sum("units")).collect())

    def was_closed_last_year(day: int) -> bool:
        date = start_date + datetime.timedelta(day)
        prior_year_day = day - (
            365 if (date - datetime.timedelta(365)).day == date.day else 366
        )
        surrounding_days = [
            prior_year_day + offset for offset in range(-7, 8) if offset
        ]
        return prior_year_day not in daily_sales and all(
            other in daily_sales for other in surrounding_days
        )

    start = -_SEASONAL_LAG_DAYS
    weekday_factors = [
        _mean_sales_ratio(daily_sales, range(start + day, 0, 7), range(start, 0))
        for day in range(7)
    ]
    adjusted_sales = {
        day: sales / weekday_factors[day % 7] for day, sales in daily_sales.items()
    }
    seasonal_factor = _mean_sales_ratio(
        adjusted_sales, range(start, start + days), range(start - _LEVEL_DAYS, start)
    )
    return [
        0.0 if was_closed_last_year(day) else seasonal_factor * weekday_factors[day % 7]
        for day in range(days)
    ]


def _mean_sales_ratio(
    daily_sales: dict[int, float], days: range, base_days: range
) -> float:
    """Return the ratio of mean sales per open day in ``days`` to that in ``base_days``.

    Defaults to 1 if either period has no open days.
    """
    period_sales, base_sales = (
        [daily_sales[day] for day in period if day in daily_sales]
        for period in (days, base_days)
    )
    return (
        statistics.fmean(period_sales) / statistics.fmean(base_sales)
        if period_sales and base_sales
        else 1.0
    )
