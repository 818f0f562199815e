"""Persist a trained model together with its predictions and holdout metrics in a table store."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame

from stocktide.session import run_in_parallel
from stocktide.sources.store import TableStore
from stocktide.sources.tables import create_literal_df

Scores = Mapping[str, float | None]


class TrainingResult(NamedTuple):
    """A fitted model (None if there was no training data), its predictions and a function to evaluate them."""

    model: PipelineModel | None
    predictions: DataFrame
    score: Callable[[DataFrame], Scores]


def make_aggregate_scorer(**metrics: Column) -> Callable[[DataFrame], Scores]:
    """Create a scorer that computes each metric as an aggregate over the predictions."""
    agg_exprs = [value.cast("double").alias(name) for name, value in metrics.items()]
    return lambda predictions: predictions.agg(*agg_exprs).first().asDict()


def publish_model(
    store: TableStore, name: str, result: TrainingResult, **extra_tables: DataFrame
) -> DataFrame:
    """Commit the predictions as table ``name`` and the metrics as ``<name>_scores``; return the predictions.

    Each metric row records the saved model's path, so the model and tables always belong to the same run.
    """
    with store.transaction() as txn:
        model_path = txn.new_folder(f"{name}_model") if result.model else None

        def save_model() -> None:
            if result.model:
                result.model.write().session(store.spark).save(model_path)

        def save_results() -> None:
            for table_name, df in {name: result.predictions, **extra_tables}.items():
                txn.recreate(table_name, df)
            metric_rows = [
                (metric, value, model_path)
                for metric, value in result.score(txn.read(name)).items()
            ]
            schema = "metric string, value double, model_path string"
            txn.recreate(
                f"{name}_scores", create_literal_df(store.spark, metric_rows, schema)
            )

        run_in_parallel(store.spark, lambda save: save(), [save_model, save_results])
    return txn.read(name)


def load_model(store: TableStore, name: str) -> PipelineModel:
    """Load the model that produced the current predictions in table ``name``."""
    model_path = store.read(f"{name}_scores").first().model_path
    if model_path is None:
        raise LookupError(f"{name} had no rows to train on")
    return PipelineModel.load(model_path)
