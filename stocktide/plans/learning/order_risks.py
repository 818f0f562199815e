"""Predict cancellation and late delivery risk for order lines from features known at order time."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    floor,
    lit,
    log,
    when,
)

from stocktide.functions.order_lines import STATUSES, OrderStatuses
from stocktide.operators.cleansing import coerce_dates
from stocktide.operators.skew import join_dimension
from stocktide.plans.learning.registry import Scores, TrainingResult
from stocktide.session import materialize

# Feature hashing keeps the model size fixed and needs no special handling for unseen values.
NUM_HASHED_FEATURES = 1 << 14


def cancellation_cases(
    orders: DataFrame, products: DataFrame, statuses: OrderStatuses = STATUSES
) -> DataFrame:
    """Build features and a ``cancelled`` label for each order line. The label is null for open lines."""
    return _build_examples(
        join_dimension(
            orders, products.select("part_no", "category"), "part_no", "line_id"
        ),
        when(~statuses.is_open(), statuses.is_cancelled()).alias("cancelled"),
        contractor=col("contractor"),
        reply_status=col("reply_status"),
        category=col("category"),
        months_ahead=_bucketize_days(
            datediff("estimated_ship_date", "order_date"), width=60, low=0, high=240
        ),
    )


def lateness_cases(
    orders: DataFrame, products: DataFrame, statuses: OrderStatuses = STATUSES
) -> DataFrame:
    """Build features and a ``was_late`` label for each firm order line with a requested delivery date.

    The main feature is the slack between the requested date and the part's lead time.
    """
    product_dim_df = products.select("part_no", "category", "lead_days")
    firm_orders_df = join_dimension(
        orders.filter(statuses.is_firm()), product_dim_df, "part_no", "line_id"
    )
    notice_days = datediff("desired_delivery", "order_date").cast("long")
    slack_days = coalesce(
        notice_days - col("lead_days"),
        datediff("desired_delivery", "standard_delivery"),
    )
    dated_orders_df = coerce_dates(
        firm_orders_df, ["desired_delivery", "standard_delivery"]
    ).filter("desired_delivery IS NOT NULL")
    return _build_examples(
        dated_orders_df.withColumns({"notice": notice_days, "slack": slack_days}),
        (col("delivery_date") > col("desired_delivery")).alias("was_late"),
        contractor=col("contractor"),
        category=col("category"),
        slack=_bucketize_days(col("slack"), width=3, low=-9, high=21),
        notice=_bucketize_days(col("notice"), width=30, low=0, high=210),
        size=floor(log(4.0, "quantity")),
    )


def _build_examples(orders: DataFrame, label: Column, **features: Column) -> DataFrame:
    string_features = (
        coalesce(value.cast("string"), lit("")).alias(name)
        for name, value in features.items()
    )
    return orders.select("line_id", label, *string_features)


def _bucketize_days(days: Column, width: int, low: int, high: int) -> Column:
    """Clip day counts to ``[low, high]`` and assign them to equal-width buckets."""
    return floor(when(days < low, low).when(days > high, high).otherwise(days) / width)


def train_risk_model(
    example_builder: Callable[[DataFrame, DataFrame], DataFrame],
    orders: DataFrame,
    products: DataFrame,
    holdout_start: date,
) -> TrainingResult:
    """Fit a logistic regression on lines ordered before ``holdout_start``, and score the later ones.

    Examples with identical features and label are pre-aggregated into weighted rows. The optimiser
    iterates over those rows, whose count barely grows with order volume.
    """
    is_holdout = col("order_date") >= holdout_start
    train_df, holdout_df = (
        example_builder(orders.filter(condition), products)
        for condition in (~is_holdout, is_holdout)
    )
    key_col, label_col, *feature_cols = train_df.columns
    label = col(label_col).cast("double").alias("label")
    weighted_df = materialize(
        train_df.dropna(subset=label_col)
        .groupBy(*feature_cols, label)
        .agg(count("*").alias("weight"))
    )

    model, risk = None, lit(0.5)
    if training_count := weighted_df.agg(F.sum("weight")).first()[0]:
        hasher = FeatureHasher(
            inputCols=feature_cols,
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
        )
        # The L2 penalty is a fixed prior: it shrinks coefficients for rare contractors and weakens with more data.
        regression = LogisticRegression(
            family="binomial",
            weightCol="weight",
            regParam=2 / training_count,
            standardization=False,
            tol=1e-4,
        )
        model = Pipeline(stages=[hasher, regression]).fit(weighted_df)
        holdout_df = model.transform(holdout_df)
        risk = vector_to_array("probability")[1]
    return TrainingResult(
        model,
        holdout_df.select(key_col, label_col, risk.alias("risk")),
        _evaluate_risk_predictions,
    )


def _evaluate_risk_predictions(predictions: DataFrame) -> Scores:
    labelled_df = (
        predictions.toDF("line_id", "label", "risk")
        .selectExpr("double(label) AS label", "risk")
        .dropna()
    )
    metrics = (
        labelled_df.agg(
            avg("risk").alias("mean_risk"), avg("label").alias("actual_share")
        )
        .first()
        .asDict()
    )
    has_both_classes = metrics["actual_share"] not in (None, 0, 1)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    return {
        "area_under_roc": evaluator.evaluate(labelled_df) if has_both_classes else None,
        **metrics,
    }
