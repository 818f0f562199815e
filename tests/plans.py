"""Helpers for inspecting shuffles in a physical plan."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame


def get_shuffle_columns(df: DataFrame) -> list[list[str]]:
    """Return the column names of each shuffle exchange. The DataFrame must not have been executed yet."""

    def iter_shuffle_columns(node) -> Iterator[list[str]]:
        if node.nodeName() == "Exchange":
            yield list(node.schema().fieldNames())
        children = node.children()
        for index in range(children.size()):
            yield from iter_shuffle_columns(children.apply(index))

    plan = df._jdf.queryExecution().executedPlan()
    return list(
        iter_shuffle_columns(
            plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
        )
    )
