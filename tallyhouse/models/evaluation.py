"""Evaluate model predictions against a naive baseline."""

import dataclasses
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, percentile_approx

from tallyhouse.sources.catalog import snapshot_table

log = logging.getLogger(__name__)


@dataclasses.dataclass(frozen=True)
class EvaluationResult:
    """A model's predictions and a one-row summary: metric, rows, model_error and baseline_error."""

    predictions: DataFrame
    errors: DataFrame

    def report(self, table: str) -> DataFrame:
        """Write the error metrics to ``table``, log them, and return the predictions."""
        log.info("%s: %s", table, snapshot_table(self.errors, table).first().asDict())
        return self.predictions


def median_log_error(
    df: DataFrame, actual_col: str, prediction_col: str, baseline: Column
) -> DataFrame:
    """Compare model and baseline on a positive target by median ``|ln(predicted / actual)|``."""

    def compute_error(prediction: Column) -> Column:
        return percentile_approx(F.abs(F.log(prediction / col(actual_col))), 0.5)

    return _summarize_errors(
        df,
        "median_log_error",
        actual_col,
        compute_error(col(prediction_col)),
        compute_error(baseline),
    )


def mean_squared_error(
    df: DataFrame, actual_col: str, prediction_col: str, baseline: Column
) -> DataFrame:
    """Compare model and baseline on a numeric or boolean target by mean squared error."""

    def compute_error(prediction: Column) -> Column:
        return avg((prediction - col(actual_col).cast("double")) ** 2)

    return _summarize_errors(
        df,
        "mean_squared_error",
        actual_col,
        compute_error(col(prediction_col)),
        compute_error(baseline),
    )


def _summarize_errors(
    df: DataFrame,
    metric: str,
    actual_col: str,
    model_error: Column,
    baseline_error: Column,
) -> DataFrame:
    return df.agg(
        lit(metric).alias("metric"),
        count(actual_col).alias("rows"),
        model_error.alias("model_error"),
        baseline_error.alias("baseline_error"),
    )
