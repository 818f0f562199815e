"""Predict a product's category from its descriptions, price and lead time."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    avg,
    col,
    concat,
    concat_ws,
    floor,
    isnotnull,
    lit,
    log2,
    lower,
    regexp_extract_all,
)

from stocktide.plans.learning.registry import TrainingResult, make_aggregate_scorer

HOLD_OUT_EVERY = 5


def build_product_features(products: DataFrame) -> DataFrame:
    """Add ``clues``, an array of description tokens and log-scale price and lead time buckets."""
    description = lower(concat_ws(" ", "model", "remark", "pack_mark"))
    tokens = regexp_extract_all(description, lit(r"\p{L}+"), 0)
    buckets = array(
        concat(lit("price:"), floor(log2("unit_price"))),
        concat(lit("lead:"), floor(2 * log2("lead_days"))),
    )
    return products.withColumn("clues", concat(tokens, array_compact(buckets)))


def train_category_classifier(products: DataFrame) -> TrainingResult:
    """Train a naive Bayes classifier and suggest categories for uncategorised products.

    Every fifth row of the product master is held out and also classified, to measure accuracy.
    """
    features_df = build_product_features(products)
    is_training_row = isnotnull("category") & (col("src_row") % HOLD_OUT_EVERY != 0)
    train_df = features_df.filter(is_training_row)
    inference_df = features_df.filter(~is_training_row)

    model = None
    scored_df = inference_df.withColumns(
        {"suggested_category": lit(None).cast("string"), "confidence": lit(0.0)}
    )
    if not train_df.isEmpty():
        label_indexer = StringIndexer(inputCol="category", outputCol="label").fit(
            train_df
        )
        stages = [
            HashingTF(
                inputCol="clues", outputCol="features", numFeatures=1 << 13, binary=True
            ),
            NaiveBayes(smoothing=0.1),
            IndexToString(
                inputCol="prediction",
                outputCol="suggested_category",
                labels=label_indexer.labels,
            ),
        ]
        model = Pipeline(stages=stages).fit(label_indexer.transform(train_df))
        scored_df = model.transform(inference_df).withColumn(
            "confidence", array_max(vector_to_array("probability"))
        )

    is_correct = col("suggested_category") == col("category")
    return TrainingResult(
        model,
        scored_df.select("part_no", "category", "suggested_category", "confidence"),
        make_aggregate_scorer(accuracy=avg(is_correct.cast("double"))),
    )
