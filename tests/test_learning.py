"""Evaluate models on held-out data and check that every row gets a valid prediction."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import coalesce, col, greatest, lit, when

from stocktide.functions.sql import IS_FIRM_SQL, as_date, cleaned
from stocktide.horizon import DEFAULT_BUSINESS_DATE
from stocktide.plans.learning import queries
from stocktide.plans.learning.arrivals import build_shipment_features
from stocktide.plans.learning.demand import train_demand_forecast_model, monthly_demand
from stocktide.plans.learning.registry import load_model
from stocktide.plans.learning.shortage_risk import compute_shortage_risk
from stocktide.plans.stock.projection import StockPlan
from stocktide.plans.stock.sql import INVENTORY_PROJECTION_SQL
from stocktide.sources.tables import read_tables
from stocktide.specs import ORDERS, PRODUCTS, SHIPMENTS
from tests.awkward import write_tables
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows, run_sql

DEMAND_SQL = f"""(SELECT part_no, order_date, quantity FROM order_info SEMI JOIN product_info USING (part_no)
              WHERE {IS_FIRM_SQL} AND quantity > 0 AND order_date BETWEEN '2023-03-01' AND '2025-02-28')"""

# Per model: SQL for the expected rows (excluding predictions) and a validity predicate for each prediction column.
EXPECTED = {
    queries.arrival_delay_model: (
        """SELECT shipment_key, CAST(eta - original_eta AS INT) AS actual_delay FROM factory_shipment
           WHERE original_eta >= '2024-12-01'""",
        {"predicted_delay": "BETWEEN -1e9 AND 1e9"},
    ),
    queries.cancellation_risk: (
        f"""SELECT line_id, CASE WHEN {IS_FIRM_SQL} THEN false WHEN status LIKE '%cancel' THEN true END AS cancelled
            FROM order_info WHERE order_date >= '2024-10-01'""",
        {"risk": "BETWEEN 0 AND 1"},
    ),
    queries.late_delivery_risk: (
        f"""SELECT line_id, delivery_date > {as_date("desired")} AS was_late
            FROM (SELECT *, {cleaned("desired_delivery")} AS desired FROM order_info)
            WHERE {IS_FIRM_SQL} AND order_date >= '2024-10-01' AND {as_date("desired")} IS NOT NULL""",
        {"risk": "BETWEEN 0 AND 1"},
    ),
    queries.demand_forecast: (
        f"""SELECT part_no, month_start, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS actual_units
            FROM (SELECT DISTINCT part_no, unnest([DATE '2024-12-01', '2025-01-01', '2025-02-01']) AS month_start
                  FROM {DEMAND_SQL} WHERE order_date < '2024-12-01')
            LEFT JOIN (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS month_start FROM {DEMAND_SQL})
            USING (part_no, month_start) GROUP BY ALL""",
        {"forecast_units": "BETWEEN 0 AND 1e30"},
    ),
    queries.demand_segments: (
        f"SELECT part_no, CAST(sum(quantity) AS BIGINT) AS units FROM {DEMAND_SQL} GROUP BY ALL",
        {"segment": "BETWEEN 0 AND 3", "distance": "BETWEEN 0 AND 1.5"},
    ),
    queries.category_suggestions: (
        "SELECT part_no, category FROM product_info WHERE category IS NULL OR src_row % 5 = 0",
        {"suggested_category": "IS NOT NULL", "confidence": "BETWEEN 0 AND 1"},
    ),
}


def predict(model, spark, data_dir: str, target: str | None = None) -> pd.DataFrame:
    expected_sql, predicates = EXPECTED[model]
    result_df = model(spark, data_dir, target)
    assert_matches_sql(
        result_df.where(" AND ".join(map(" ".join, predicates.items()))).drop(
            *predicates
        ),
        data_dir,
        expected_sql,
    )
    return result_df.toPandas()


def read_saved_scores(store, name: str) -> dict[str, float]:
    assert load_model(store, name).stages
    return dict(collect_rows(store.read(f"{name}_scores").select("metric", "value")))


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    num_positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2)
        / num_positives
        / (~labels).sum()
    )


@pytest.mark.parametrize("model", EXPECTED, ids=lambda model: model.__name__)
def test_edge_case_rows_get_valid_predictions(spark, awkward_dir, model):
    predict(model, spark, awkward_dir)


@pytest.mark.parametrize("model", EXPECTED, ids=lambda model: model.__name__)
def test_model_trains_on_single_row(spark, tmp_path, model):
    days = [date(2024, 1, 1), date(2025, 1, 1)]
    line = {"part_no": "A", "quantity": 3, "desired_delivery": "2025-01-01"}
    tables = {
        "product_info": [
            {"part_no": "A", "category": "Cable", "src_row": 1},
            {"part_no": "B", "src_row": 2},
        ],
        "order_info": [
            {"line_id": day.year, "order_date": day, "delivery_date": day, **line}
            for day in days
        ],
        "factory_shipment": [
            {"shipment_key": str(day), "eta": day, "original_eta": day} for day in days
        ],
    }
    assert not predict(model, spark, write_tables(tmp_path, tables)).empty


def test_arrival_delay_beats_median_baseline_and_can_be_reloaded(
    spark, sample_dir, store
):
    predictions = predict(queries.arrival_delay_model, spark, sample_dir, store.root)
    training_median_sql = "SELECT median(eta - original_eta) FROM factory_shipment WHERE original_eta < '2024-12-01'"
    ((median,),) = run_sql(sample_dir, training_median_sql)
    mae = (predictions.actual_delay - predictions.predicted_delay).abs().mean()
    assert mae <= 0.9 * (predictions.actual_delay - median).abs().mean()
    assert read_saved_scores(store, "arrival_delay")[
        "mean_absolute_error"
    ] == pytest.approx(mae)

    features_df = build_shipment_features(
        *read_tables(spark, sample_dir, SHIPMENTS.name, PRODUCTS.name)
    )
    reloaded_predictions = dict(
        collect_rows(
            load_model(store, "arrival_delay")
            .transform(features_df)
            .select("shipment_key", "prediction")
        )
    )
    assert predictions.shipment_key.map(reloaded_predictions).tolist() == pytest.approx(
        predictions.predicted_delay.tolist()
    )


@pytest.mark.parametrize(
    ("model", "least_area"),
    [(queries.cancellation_risk, 0.62), (queries.late_delivery_risk, 0.75)],
)
def test_risk_models_meet_min_auc_on_holdout(
    spark, sample_dir, store, model, least_area
):
    labelled = predict(model, spark, sample_dir, store.root).dropna()
    labels = labelled.iloc[:, 1].astype(bool)
    auc = area_under_roc(labels, labelled.risk)
    assert auc >= least_area
    assert labelled.risk.mean() == pytest.approx(labels.mean(), abs=0.08)
    assert read_saved_scores(store, model.__name__)["area_under_roc"] == pytest.approx(
        auc, abs=0.01
    )


def test_demand_forecast_beats_zero_and_last_month_baselines(spark, sample_dir, store):
    predictions = predict(queries.demand_forecast, spark, sample_dir, store.root)
    training_sql = f"""SELECT part_no, sum(quantity) / 21, coalesce(sum(quantity) FILTER (order_date >= '2024-11-01'), 0)
                   FROM {DEMAND_SQL} WHERE order_date < '2024-12-01' GROUP BY ALL"""
    predictions = predictions.merge(
        pd.DataFrame(
            run_sql(sample_dir, training_sql), columns=["part_no", "usual", "november"]
        )
    )
    model_error, *baseline_errors = (
        ((predictions.actual_units - forecast) ** 2 / (1 + predictions.usual)).sum()
        for forecast in (predictions.forecast_units, 0, predictions.november)
    )
    assert model_error < min(baseline_errors)
    assert read_saved_scores(store, "demand_forecast")[
        "weighted_squared_error"
    ] == pytest.approx(model_error)


def test_holdout_months_do_not_leak_into_forecast(spark, sample_dir):
    orders_df, products_df = read_tables(spark, sample_dir, ORDERS.name, PRODUCTS.name)

    def run_forecast(lines_df) -> list[tuple]:
        trained = train_demand_forecast_model(
            monthly_demand(lines_df, products_df, DEFAULT_BUSINESS_DATE),
            DEFAULT_BUSINESS_DATE,
        )
        return collect_rows(
            trained.predictions.select("part_no", "month_start", "forecast_units")
        )

    assert_same_rows(
        run_forecast(orders_df),
        run_forecast(orders_df.where("order_date < '2024-12-01'")),
    )


def test_segments_are_compact_and_distances_match_centroids(spark, sample_dir, store):
    predictions = (
        predict(queries.demand_segments, spark, sample_dir, store.root)
        .set_index("part_no")
        .sort_index()
    )
    period_demand_sql = f"""SELECT part_no, date_diff('month', DATE '2023-03-01', order_date) // 3, sum(quantity)
                    FROM {DEMAND_SQL} GROUP BY ALL"""
    units = (
        pd.DataFrame(run_sql(sample_dir, period_demand_sql))
        .pivot(index=0, columns=1, values=2)
        .fillna(0)
    )
    profiles = units.div(predictions.units, axis=0)
    by_segment = profiles.groupby(predictions.segment)
    assert np.allclose(
        predictions.distance,
        np.linalg.norm(profiles - by_segment.transform("mean"), axis=1),
    )
    assert (predictions.distance**2).sum() <= 0.82 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()
    saved_profiles = store.read("demand_segment_profiles").orderBy("segment").collect()
    assert len(saved_profiles) == 4 and np.allclose(
        [row.mean_profile for row in saved_profiles], by_segment.mean()
    )


def test_category_suggestions_meet_min_accuracy(spark, sample_dir, store):
    holdout = predict(
        queries.category_suggestions, spark, sample_dir, store.root
    ).dropna()
    accuracy = (holdout.category == holdout.suggested_category).mean()
    assert accuracy >= 0.65
    assert read_saved_scores(store, "category_suggestions")[
        "accuracy"
    ] == pytest.approx(accuracy)


def test_shortage_risk_covers_all_projected_parts_and_weeks(case):
    risk_df = queries.shortage_risk_forecast(*case).where(
        "shortage_probability BETWEEN 0 AND 1"
    )
    weekly_balance_sql = f"""SELECT part_no, day AS week_end, balance AS planned_balance FROM ({INVENTORY_PROJECTION_SQL})
                 WHERE day >= '2025-03-15' AND (isodow(day) = 7 OR day = '2025-08-28')"""
    assert_matches_sql(
        risk_df.select("part_no", "week_end", "planned_balance"),
        case[1],
        weekly_balance_sql,
    )


def test_shortage_risk_matches_monte_carlo_simulation(spark, tmp_path):
    """Use a history where half of the shipments were ten days late, 20% of order lines were cancelled,
    and a two-unit line was ordered every five days and shipped a week later."""
    today = DEFAULT_BUSINESS_DATE
    week_end = date(2025, 4, 13)
    past_dates = [date(2024, 3, 1) + timedelta(5 * step) for step in range(73)]
    history = [
        {"order_date": day, "actual_ship_date": day + timedelta(7)}
        for day in past_dates
    ]
    history += [{"actual_ship_date": past_dates[0]}] * 7 + [
        {"estimated_ship_date": past_dates[0], "status": "cancel"}
    ] * 20
    pending = [
        {"estimated_ship_date": week_end, "status": status}
        for status in ["ordered", "quotation"] * 15
    ]
    past_shipments = [
        {"original_eta": past_dates[0], "eta": past_dates[0] + timedelta(delay)}
        for delay in (0, 10)
    ]
    open_shipments = [{"original_eta": week_end, "eta": week_end}] * 20
    tables = {
        "product_info": [{"part_no": "A", "month_end_stock": 33, "src_row": 1}],
        "order_info": [
            {"line_id": n, "part_no": "A", "quantity": 2, **line}
            for n, line in enumerate(history + pending)
        ],
        "factory_shipment": [
            {"shipment_key": str(n), "part_no": "A", "qty": 3, **row}
            for n, row in enumerate(past_shipments + open_shipments)
        ],
    }
    forecast_df = queries.shortage_risk_forecast(spark, write_tables(tmp_path, tables))
    risk = forecast_df.where(col("week_end") == week_end).first()

    rng = np.random.default_rng(1)
    num_trials = 200_000
    new_lines = rng.poisson(((week_end - today).days - 7) / 5, num_trials)
    # The last historical order line shipped in March, so deduct it from the opening stock.
    on_hand = 33 - 2
    balances = (
        on_hand
        + 3 * rng.binomial(20, 0.5, num_trials)
        - 2 * rng.binomial(30, 0.8, num_trials)
        - 2 * new_lines
    )
    assert risk.planned_balance == on_hand + 60 - 30
    assert (risk.expected_balance, risk.balance_deviation) == pytest.approx(
        (balances.mean(), balances.std()), abs=0.1
    )
    assert risk.shortage_probability == pytest.approx((balances < 0).mean(), abs=0.01)


def test_shortage_risk_stays_high_for_duration_of_historical_delay(spark, tmp_path):
    due_date = date(2025, 3, 17)
    delay = timedelta(150)
    shipments = [(date(2024, 1, 1), date(2024, 1, 1) + delay), (due_date, due_date)]
    tables = {
        "product_info": [{"part_no": "A", "month_end_stock": -5, "src_row": 1}],
        "factory_shipment": [
            {
                "shipment_key": str(eta),
                "part_no": "A",
                "qty": 9,
                "original_eta": original_eta,
                "eta": eta,
            }
            for original_eta, eta in shipments
        ],
    }
    forecast_df = queries.shortage_risk_forecast(spark, write_tables(tmp_path, tables))
    risks = dict(collect_rows(forecast_df.select("week_end", "shortage_probability")))
    assert (
        risks == {week_end: float(week_end < date(2025, 8, 14)) for week_end in risks}
        and len(risks) == 25
    )


def test_shortage_risk_beats_projection_in_backtest(spark, sample_dir):
    """Backtest from six months earlier using only data known at the time, and compare Brier scores."""
    cutoff = date(2024, 9, 15)
    actual_plan = StockPlan.from_folder(spark, sample_dir, as_of=cutoff)
    is_unshipped = coalesce("actual_ship_date", "estimated_ship_date") > cutoff
    orders_df = actual_plan.orders.where(col("order_date") <= cutoff).withColumns(
        {
            "status": when(
                is_unshipped & actual_plan.statuses.is_cancelled(), "ordered"
            ).otherwise(col("status")),
            "actual_ship_date": when(~is_unshipped, col("actual_ship_date")),
        }
    )
    initial_eta = greatest(coalesce("original_eta", "eta"), lit(cutoff + timedelta(1)))
    shipments_df = actual_plan.shipments.withColumn(
        "eta", when(col("eta") > cutoff, initial_eta).otherwise(col("eta"))
    )

    outcomes_df = compute_shortage_risk(actual_plan).selectExpr(
        "part_no", "week_end", "int(planned_balance < 0) AS was_short"
    )
    forecast_df = compute_shortage_risk(
        replace(actual_plan, orders=orders_df, shipments=shipments_df)
    )
    scored_df = forecast_df.join(outcomes_df, ["part_no", "week_end"])
    model_brier_score, baseline_brier_score = scored_df.selectExpr(
        "avg(pow(shortage_probability - was_short, 2))",
        "avg(pow(int(planned_balance < 0) - was_short, 2))",
    ).first()
    assert model_brier_score < baseline_brier_score
