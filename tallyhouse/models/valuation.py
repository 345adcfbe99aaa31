"""Regression models on cleaned sales: sale price, assessed value and the sold-as-vacant flag.

Each model is trained on sales before a cutoff date and scores the remaining rows, so its reported
error is measured on held-out data. Categorical features are hashed, which requires no vocabulary
and handles unseen values.
"""

import datetime
import math
from collections.abc import Sequence

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    concat_ws,
    datediff,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    percentile_approx,
    trim,
    when,
    year,
    zeroifnull,
)

from tallyhouse.functions.matching import folded
from tallyhouse.functions.numbers import positive_or_null
from tallyhouse.functions.text import plain_capitals
from tallyhouse.models.evaluation import (
    EvaluationResult,
    mean_squared_error,
    median_log_error,
)
from tallyhouse.plans.property.market import filter_priced_sales
from tallyhouse.sources.workspace import materialize

TRAINING_CUTOFF = datetime.date(2024, 1, 1)

_NUM_HASH_FEATURES = 512
_RIDGE_PENALTY = 1e-4
_MAX_AMOUNT = 2**31
# Rows where the initial fit is off by more than this factor are outliers and get near-zero weight.
_OUTLIER_FACTOR = 3
# Prices that differ from the median by more than this factor are treated as nominal or mistyped.
_IMPLAUSIBLE_FACTOR = 15


def predict_prices(
    clean: DataFrame, cutoff: datetime.date = TRAINING_CUTOFF
) -> EvaluationResult:
    """Predict sale prices on or after the cutoff from assessed value, size and location."""
    assessed_value = positive_or_null("totalvalue")
    year_built = when(
        F.col("yearbuilt").between(1500, year("newsaledate")), F.col("yearbuilt")
    )
    numeric_cols = [
        _years_since(cutoff),
        log(assessed_value),
        log(when(F.col("acreage") < float("inf"), F.col("acreage"))),
        log("bedrooms"),
        log("fullbath"),
        log1p(year("newsaledate") - year_built),
    ]
    # Property type and location matter far more for sales without an assessment, so cross each
    # categorical feature with a missing-assessment indicator.
    categorical_cols = [
        concat_ws("/", assessed_value.isNull(), c) for c in _categorical_features()
    ]
    inputs = _prepare_model_inputs(
        filter_priced_sales(clean),
        F.col("saleprice"),
        cutoff,
        numeric_cols,
        categorical_cols,
    )
    predictions, median = _fit_predict_amounts(inputs)
    predictions = predictions.toDF("uniqueid", "saleprice", "predicted_price")
    return EvaluationResult(
        predictions, median_log_error(predictions, *predictions.columns[1:], median)
    )


def estimate_assessments(
    clean: DataFrame, cutoff: datetime.date = TRAINING_CUTOFF
) -> EvaluationResult:
    """Estimate assessed values using only features that do not depend on assessor data."""
    input_cols = [
        "uniqueid",
        "saleprice",
        "newsaledate",
        "landuse",
        "soldasvacant",
        "newpropertycity",
    ]
    sales_df = materialize(
        clean.select(*input_cols, positive_or_null("totalvalue").alias("value")),
        "sales",
    )
    train_df = sales_df.filter(
        F.col("value").isNotNull() & (F.col("newsaledate") < cutoff)
    )
    median_log_price = (
        train_df.agg(percentile_approx(log("saleprice"), 0.5)).first()[0] or 0.0
    )
    log_price_ratio = log("saleprice") - median_log_price
    numeric_cols = [
        _years_since(cutoff),
        when(F.abs(log_price_ratio) < math.log(_IMPLAUSIBLE_FACTOR), log_price_ratio),
    ]
    categorical_cols = [
        concat_ws("/", numeric_cols[1].isNull(), c) for c in _categorical_features()
    ]
    inputs = _prepare_model_inputs(
        sales_df, F.col("value"), cutoff, numeric_cols, categorical_cols
    )
    estimates, median = _fit_predict_amounts(inputs)
    estimates = estimates.toDF("uniqueid", "known_value", "estimated_value")
    return EvaluationResult(
        estimates, median_log_error(estimates, *estimates.columns[1:], median)
    )


def predict_vacancy(
    clean: DataFrame, cutoff: datetime.date = TRAINING_CUTOFF
) -> EvaluationResult:
    """Predict the sold-as-vacant probability for held-out, undated and unlabelled sales."""
    vacant_flag = folded("soldasvacant")
    label = when(vacant_flag.isin("YES", "NO"), vacant_flag == "YES")
    land_use = plain_capitals(trim("landuse"))
    assessor_cols = ("totalvalue", "buildingvalue", "yearbuilt", "bedrooms")
    null_pattern = concat_ws("/", *[F.col(name).isNull() for name in assessor_cols])
    inputs = _prepare_model_inputs(
        clean,
        label,
        cutoff,
        [],
        [land_use, null_pattern, concat_ws("/", land_use, null_pattern)],
    )

    # All features are categorical, so weighted least squares on their distinct combinations
    # estimates the vacancy rate of each and generalizes to rare or unseen combinations.
    train_df = inputs.filter("training").withColumn(
        "label", F.col("target").cast("double")
    )
    counts_df = train_df.groupBy(
        "label", *_columns_with_prefix(inputs, "category")
    ).count()
    vacancy_rate = train_df.agg(avg("label")).first()[0]
    holdout_df = inputs.filter("NOT training")
    probability = baseline = lit(vacancy_rate).cast("double")
    if vacancy_rate is not None:
        model = (
            _build_ridge_regression()
            .setWeightCol("count")
            .fit(_with_features(counts_df))
        )
        holdout_df = model.transform(_with_features(holdout_df))
        probability = _clip_prediction(0, 1)
    predictions = holdout_df.select("uniqueid", "target", probability).toDF(
        "uniqueid", "label", "vacant_probability"
    )
    metrics = mean_squared_error(predictions, "label", "vacant_probability", baseline)
    return EvaluationResult(predictions, metrics)


def _years_since(cutoff: datetime.date) -> Column:
    return datediff("newsaledate", lit(cutoff)) / 365.25


def _categorical_features() -> list[Column]:
    return [
        plain_capitals(trim(name))
        for name in ("landuse", "newpropertycity", "soldasvacant")
    ]


def _prepare_model_inputs(
    sales_df: DataFrame,
    target: Column,
    cutoff: datetime.date,
    numeric_cols: Sequence[Column],
    categorical_cols: Sequence[Column],
) -> DataFrame:
    """Materialize uniqueid, the target, the training flag and the feature columns.

    Each numeric feature is zero-imputed and paired with a missing-value indicator.
    """
    imputed_cols = [
        expr
        for col in numeric_cols
        for expr in (zeroifnull(col), col.isNull().cast("double"))
    ]
    is_training = target.isNotNull() & coalesce(
        F.col("newsaledate") < cutoff, lit(False)
    )
    inputs = sales_df.select(
        "uniqueid",
        target.alias("target"),
        is_training.alias("training"),
        *[col.alias(f"number_{i}") for i, col in enumerate(imputed_cols)],
        *[col.alias(f"category_{i}") for i, col in enumerate(categorical_cols)],
    )
    return materialize(inputs, "model-inputs")


def _columns_with_prefix(df: DataFrame, prefix: str) -> list[str]:
    return [name for name in df.columns if name.startswith(prefix)]


def _with_features(inputs: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=_columns_with_prefix(inputs, "category"),
        outputCol="slots",
        numFeatures=_NUM_HASH_FEATURES,
    )
    feature_cols = [*_columns_with_prefix(inputs, "number"), "slots"]
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    return assembler.transform(hasher.transform(inputs))


def _fit_predict_amounts(inputs: DataFrame) -> tuple[DataFrame, Column]:
    """Fit a log-linear model and return predictions for non-training rows and the training median.

    Each fit accumulates the normal equations in one pass. The second fit down-weights outliers.
    """
    median = inputs.filter("training").agg(percentile_approx("target", 0.5)).first()[0]
    baseline = lit(median).cast("double")
    if median is None:
        return inputs.select("uniqueid", "target", baseline), baseline

    features_df = _with_features(inputs).withColumn("label", log("target"))
    train_df = features_df.filter("training")
    residual = F.abs(F.col("label") - F.col("prediction"))
    weight = when(residual < math.log(_OUTLIER_FACTOR), 1.0).otherwise(1e-6)
    weighted_df = (
        _build_ridge_regression()
        .fit(train_df)
        .transform(train_df)
        .withColumn("weight", weight)
    )
    model = (
        _build_ridge_regression()
        .setWeightCol("weight")
        .fit(weighted_df.drop("prediction"))
    )

    predicted_amount = exp(_clip_prediction(0, math.log(_MAX_AMOUNT)))
    holdout_df = model.transform(features_df.filter("NOT training"))
    return holdout_df.select("uniqueid", "target", predicted_amount), baseline


def _build_ridge_regression() -> GeneralizedLinearRegression:
    # LinearRegression fits the same model but rescans the data to compute its training summary.
    return GeneralizedLinearRegression(family="gaussian", regParam=_RIDGE_PENALTY)


def _clip_prediction(low: float, high: float) -> Column:
    return least(greatest("prediction", lit(low)), lit(high))
