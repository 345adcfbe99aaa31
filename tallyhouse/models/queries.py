"""Model job entry points. Each takes a SparkSession and the directory of input tables.

Prediction jobs also log the model and baseline errors, and write both to the scratch database.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import clusters, forecast, owners, price_index, valuation
from tallyhouse.plans.orders.queries import order_lines
from tallyhouse.plans.property.queries import clean_sales, raw_sales
from tallyhouse.sources.catalog import scratch_database


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quarterly price index from resales of the same parcel."""
    return price_index.fit_quarterly_index(clean_sales(spark, data_dir))


def sale_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sale price model on property features, and predict prices for the latest sales."""
    result = valuation.predict_prices(clean_sales(spark, data_dir))
    return result.report(f"{scratch_database(spark)}.sale_price_errors")


def vacant_flag_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier to suggest the sold-as-vacant flag where it is missing or ambiguous."""
    result = valuation.predict_vacancy(clean_sales(spark, data_dir))
    return result.report(f"{scratch_database(spark)}.vacant_flag_errors")


def assessed_value_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the assessed value of sales that lack assessor data."""
    result = valuation.estimate_assessments(clean_sales(spark, data_dir))
    return result.report(f"{scratch_database(spark)}.assessed_value_errors")


def owner_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each owner a canonical id across spellings, co-owners and mailing addresses."""
    return owners.resolve_owners(raw_sales(spark, data_dir))


def hourly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly pizza demand per shop over a four-week horizon."""
    result = forecast.forecast_demand(order_lines(spark, data_dir))
    return result.report(f"{scratch_database(spark)}.demand_forecast_errors")


def shop_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster shops by hourly demand profile."""
    return clusters.cluster_shops(order_lines(spark, data_dir))
