"""Predict a shipment's arrival delay in days relative to its original ETA."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, least, lit, percentile

from stocktide.operators.skew import join_dimension
from stocktide.plans.learning.registry import TrainingResult, make_aggregate_scorer
from stocktide.plans.stock.inbound import factory, with_slip_days
from stocktide.session import materialize

FEATURE_COLUMNS = ["ship_method", "factory", "category"]


def build_shipment_features(shipments: DataFrame, products: DataFrame) -> DataFrame:
    """Return shipments with the model's features: shipping method, purchase order factory and category."""
    enriched_df = join_dimension(
        shipments, products.select("part_no", "category"), "part_no", "shipment_key"
    )
    return with_slip_days(enriched_df).withColumn("factory", factory())


def train_arrival_delay_model(
    shipments: DataFrame, products: DataFrame, holdout_start: date
) -> TrainingResult:
    """Fit a single-pass linear regression on shipments with an original ETA before ``holdout_start``.

    A few outliers are weeks late for reasons the features do not capture. Training labels are therefore
    clipped to the 5th and 95th percentiles, so the model targets the typical delay rather than the mean.
    """
    is_holdout = col("original_eta") >= holdout_start
    train_df, holdout_df = (
        build_shipment_features(shipments.filter(condition), products)
        for condition in (~is_holdout, is_holdout)
    )
    delay_counts_df = materialize(
        train_df.filter("slip IS NOT NULL").groupBy(*FEATURE_COLUMNS, "slip").count()
    )

    model, median = None, 0
    if percentiles := delay_counts_df.agg(
        percentile("slip", [0.05, 0.5, 0.95], col("count"))
    ).first()[0]:
        low, median, high = percentiles
        clipped_delay = least(greatest("slip", lit(low)), lit(high))
        hasher = FeatureHasher(
            inputCols=FEATURE_COLUMNS, outputCol="features", numFeatures=512
        )
        regression = LinearRegression(weightCol="count", solver="normal", regParam=0.01)
        model = Pipeline(stages=[hasher, regression]).fit(
            delay_counts_df.withColumn("label", clipped_delay)
        )

    scored_df = (
        model.transform(holdout_df)
        if model
        else holdout_df.withColumn("prediction", lit(0.0))
    )
    actual_delay = col("actual_delay")
    return TrainingResult(
        model,
        scored_df.selectExpr(
            "shipment_key", "slip AS actual_delay", "prediction AS predicted_delay"
        ),
        make_aggregate_scorer(
            mean_absolute_error=avg(F.abs(actual_delay - col("predicted_delay"))),
            error_of_training_median=avg(F.abs(actual_delay - median)),
        ),
    )
