"""Per-part demand models: forecasting, intermittent demand rates and clustering by demand profile.

All three take one fixed-length array of monthly demand per part as input.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    element_at,
    explode,
    greatest,
    lit,
    map_from_entries,
    months_between,
    sequence,
    sqrt,
    struct,
    transform,
    trunc,
    when,
    zeroifnull,
    zip_with,
)

from stocktide.functions.aggregates import total
from stocktide.functions.order_lines import STATUSES, OrderStatuses
from stocktide.horizon import closed_months
from stocktide.plans.learning.registry import TrainingResult, make_aggregate_scorer
from stocktide.plans.stock.parts import filter_known_parts
from stocktide.session import materialize

HISTORY_MONTHS = 24
FORECAST_MONTHS = 3


def monthly_demand(
    orders: DataFrame,
    products: DataFrame,
    as_of: date,
    statuses: OrderStatuses = STATUSES,
) -> DataFrame:
    """Return firm units for each of the last 24 closed ``months``, per ordered part in the product master."""
    history_period = closed_months(as_of, HISTORY_MONTHS)
    month_index = months_between(
        trunc("order_date", "month"), lit(history_period.start)
    ).cast("int")
    units_by_month = map_from_entries(collect_list(struct("month", "units")))
    series_df = (
        orders.filter(
            statuses.is_firm()
            & history_period.holds("order_date")
            & (col("quantity") > 0)
        )
        .groupBy("part_no", month_index.alias("month"))
        .agg(F.sum("quantity").alias("units"))
        .groupBy("part_no")
        .agg(units_by_month.alias("by_month"))
    )
    monthly_units = transform(
        sequence(lit(0), lit(HISTORY_MONTHS - 1)),
        lambda i: zeroifnull(col("by_month")[i]),
    )
    return filter_known_parts(series_df, products).select(
        "part_no", monthly_units.alias("months")
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def intermittent_demand_rate(demand_df: DataFrame, smoothing: float = 0.1) -> DataFrame:
    """Estimate monthly demand by exponentially smoothing demand sizes and intervals separately (Croston, 1972)."""
    indexed_months = transform(
        "months",
        lambda units, index: struct((index + 1).alias("month"), units.alias("units")),
    )

    def build_state(size: Column, interval: Column, month: Column) -> Column:
        return struct(
            size.alias("smoothed_size"),
            interval.alias("smoothed_gap"),
            month.alias("month"),
        )

    def update_state(state: Column, order: Column) -> Column:
        alpha = when(state["month"] == 0, 1.0).otherwise(smoothing)
        size = state["smoothed_size"]
        interval = state["smoothed_gap"]
        elapsed_months = order["month"] - state["month"]
        return build_state(
            size + alpha * (order["units"] - size),
            interval + alpha * (elapsed_months - interval),
            order["month"],
        )

    final_state = aggregate(
        "orders", build_state(lit(0.0), lit(0.0), lit(0)), update_state
    )
    return (
        demand_df.withColumn(
            "orders", F.filter(indexed_months, lambda month: month["units"] > 0)
        )
        .select(
            "part_no",
            F.size("orders").alias("demand_months"),
            final_state.alias("last"),
        )
        .select("part_no", "demand_months", "last.smoothed_size", "last.smoothed_gap")
        .withColumn("monthly_rate", col("smoothed_size") / col("smoothed_gap"))
    )


def train_demand_forecast_model(demand_df: DataFrame, as_of: date) -> TrainingResult:
    """Forecast the last three closed months from the preceding 21.

    A single regression across all parts uses each part's 12-month mean, 6-month mean and mean for the
    same season a year earlier. It is trained on rolling forecast origins within the training period,
    with sample weights that keep high-volume parts from dominating the fit.
    """
    training_months = HISTORY_MONTHS - FORECAST_MONTHS
    training_mean = _array_sum(F.slice("months", 1, training_months)) / training_months
    parts_df = materialize(
        demand_df.filter(training_mean > 0).withColumn(
            "weight", 1 / (1 + training_mean)
        )
    )
    holdout_df = _build_forecast_examples(parts_df, [training_months])

    model = None
    if not parts_df.isEmpty():
        regression = LinearRegression(
            labelCol="actual_units", weightCol="weight", solver="normal", regParam=0.1
        )
        model = Pipeline(stages=[regression]).fit(
            _build_forecast_examples(
                parts_df, range(13, training_months - FORECAST_MONTHS + 1)
            )
        )

    scored_df = (
        model.transform(holdout_df)
        if model
        else holdout_df.withColumn("prediction", lit(0.0))
    )
    predictions = scored_df.select(
        "part_no",
        add_months(
            lit(closed_months(as_of, HISTORY_MONTHS).start), col("target") - 1
        ).alias("month_start"),
        "actual_units",
        greatest("prediction", lit(0.0)).alias("forecast_units"),
        element_at("months", training_months).alias("last_known_units"),
        "weight",
    )

    def weighted_squared_error(forecast: Column) -> Column:
        return total(col("weight") * F.pow(col("actual_units") - forecast, 2))

    scorer = make_aggregate_scorer(
        weighted_squared_error=weighted_squared_error(col("forecast_units")),
        error_of_zero=weighted_squared_error(lit(0)),
        error_of_last_month=weighted_squared_error(col("last_known_units")),
    )
    return TrainingResult(model, predictions, scorer)


def _build_forecast_examples(parts_df: DataFrame, origins: Iterable[int]) -> DataFrame:
    """Build one example per part, ``origin`` (last observed month, 1-based) and subsequent ``target`` month."""
    origin, target = col("origin"), col("target")

    def window_mean(start: Column, num_months: int) -> Column:
        return _array_sum(F.slice("months", start, num_months)) / num_months

    features = array(
        window_mean(origin - 11, 12),
        window_mean(origin - 5, 6),
        window_mean(target - 13, 3),
    )
    return (
        parts_df.withColumn("origin", explode(lit(list(origins))))
        .withColumn("target", explode(sequence(origin + 1, origin + FORECAST_MONTHS)))
        .withColumns(
            {
                "features": array_to_vector(features),
                "actual_units": element_at("months", target),
            }
        )
    )


def train_demand_segment_model(
    demand_df: DataFrame, num_segments: int = 4
) -> tuple[TrainingResult, DataFrame]:
    """Cluster parts by their demand share per three-month period, and also return each segment's mean profile.

    K-means runs on distinct profiles weighted by part count, so duplicate profiles add no training cost.
    """
    num_periods = HISTORY_MONTHS // 3
    demand_shares = array(
        *(
            _array_sum(F.slice("months", 3 * period + 1, 3)) / col("units")
            for period in range(num_periods)
        )
    )
    total_units = aggregate("months", lit(0).cast("long"), lambda acc, x: acc + x)
    parts_df = materialize(
        demand_df.withColumn("units", total_units).select(
            "part_no", "units", demand_shares.alias("profile")
        )
    )
    feature_exprs = {"features": array_to_vector("profile")}
    profiles_df = materialize(
        parts_df.groupBy("profile").count().withColumns(feature_exprs)
    )

    model = None
    if not profiles_df.isEmpty():
        # The block solver fails when there are fewer profiles than segments.
        kmeans = KMeans(
            k=num_segments,
            seed=0,
            solver="row",
            weightCol="count",
            predictionCol="segment",
        )
        model = Pipeline(stages=[kmeans]).fit(profiles_df)
    clustered_df = (
        model.transform(parts_df.withColumns(feature_exprs))
        if model
        else parts_df.withColumn("segment", lit(0))
    )

    mean_profile = array(
        *(avg(col("profile")[period]) for period in range(num_periods))
    )
    centroids_df = materialize(
        clustered_df.groupBy("segment").agg(
            count("*").alias("parts"), mean_profile.alias("mean_profile")
        )
    )
    distance = sqrt(
        _array_sum(
            zip_with("profile", "mean_profile", lambda x, mean: (x - mean) * (x - mean))
        )
    )
    # Safe to broadcast: there is one row per segment, regardless of catalogue size.
    joined_df = clustered_df.join(broadcast(centroids_df), "segment")
    predictions = joined_df.select(
        "part_no", "units", "segment", distance.alias("distance")
    )
    return (
        TrainingResult(
            model,
            predictions,
            make_aggregate_scorer(summed_squared_distance=F.sum(F.pow("distance", 2))),
        ),
        centroids_df,
    )
