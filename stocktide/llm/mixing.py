"""Mix sources to target weights by hierarchical budgeting, using only Spark SQL functions.

Documents are grouped into a hierarchy, such as domain, language, source. A node's capacity is its token count
times the maximum number of epochs. Capacities are summed bottom-up, and the token budget is then split
top-down by weight. Budget beyond a node's capacity is redistributed to its siblings, and to its parent's siblings
only once the parent is at capacity. Each leaf reads its documents epoch by epoch, with a different seeded
order for each epoch, until its budget is spent.

Only ids and token counts are shuffled. Running totals are computed in blocks to avoid putting a leaf in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    create_map,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from stocktide.llm.corpus import (
    KEY,
    select_keyed_rows,
    deduplicate_keyed_rows,
    checkpoint_and_release_shuffles,
)
from stocktide.operators.ordering import (
    RunningAggregate,
    WindowFrame,
    in_blocks,
    with_running_aggregates,
)
from stocktide.operators.skew import join_dimension


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy, with a sampling weight for each column value relative to its siblings.

    Values come from the column ``name``, or from the SQL ``expression`` if given. Unlisted values and
    nulls get the ``default`` weight. A weight of 0 excludes a node and its subtree.
    """

    name: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0
    expression: str | None = None

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < float("inf")
            for weight in (self.default, *self.weights.values())
        ):
            raise ValueError(
                f"the weights of {self.name} must be finite and not negative"
            )

    def weight_of(self, value: Column) -> Column:
        weight_map = create_map(
            *(
                lit(part)
                for name, weight in self.weights.items()
                for part in (name, float(weight))
            )
        )
        return coalesce(
            weight_map.cast("map<string, double>")[value], lit(float(self.default))
        )


@dataclass(frozen=True)
class MixtureConfig:
    """Sampling settings: a total budget of ``tokens`` (default: the corpus size) and at most ``max_epochs`` per document.

    ``token_count`` is a SQL expression for a document's token count; by default it counts words.
    """

    levels: Sequence[MixtureLevel]
    tokens: int | None = None
    max_epochs: int = 4
    seed: int = 0
    token_count: str = r"regexp_count(text, '[^\\x20\\x09-\\x0D]+')"

    def __post_init__(self) -> None:
        if not self.levels or self.max_epochs < 1 or (self.tokens or 0) < 0:
            raise ValueError(
                "a mixture needs a level, at least one epoch, and a budget that is not negative"
            )


def compute_leaf_budgets(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return the ``path`` of level values, available ``tokens`` and ``budget`` for each leaf eligible for sampling.

    Budgets are integers that sum to the requested token count, or to the total capacity if that is smaller.
    """
    return _allocate_budgets(_count_doc_tokens(docs, mixture), mixture)


def select_mixture(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return one row per sample: ``doc_id``, leaf ``path``, ``n_tokens``, ``epoch``, ``tokens_taken``, ``draw_order``.

    ``tokens_taken`` equals ``n_tokens`` unless the leaf's budget runs out mid-document, so it sums exactly to
    the budgets. ``draw_order`` is the sort key within an epoch; ties are broken by id and text. The result depends
    on the seed but not on partitioning. Null level values form their own nodes. Texts with no tokens, including
    nulls, are never sampled. Rows are deduplicated by id, text and path. Other columns are
    ignored, and empty input gives empty output.
    """
    return _sample_documents(_count_doc_tokens(docs, mixture), mixture).drop(*KEY)


def mix_documents(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return the rows of ``docs`` sampled by :func:`select_mixture`, adding ``epoch``, ``tokens_taken`` and ``draw_order``.

    These replace any input columns with the same names. Texts are not truncated. If a document's duplicate rows
    differ in other columns, a hash of the full row determines which one is used.
    """
    sample_cols = ("epoch", "tokens_taken", "draw_order")
    samples = _sample_documents(_count_doc_tokens(docs, mixture), mixture).select(
        *KEY, "path", struct(*sample_cols).alias("draw")
    )
    sampled_rows = deduplicate_keyed_rows(_with_paths(docs, mixture), "path").join(
        samples, [*KEY, "path"]
    )
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in sample_cols
    ]
    return sampled_rows.select(*passthrough_cols, "draw.*")


def _with_paths(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    level_values = (
        expr(level.expression) if level.expression else col(level.name)
        for level in mixture.levels
    )
    path = array(*(value.cast("string") for value in level_values))
    return select_keyed_rows(
        docs,
        path.alias("path"),
        expr(mixture.token_count).cast("long").alias("n_tokens"),
    )


def _count_doc_tokens(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    by_document = _with_paths(docs, mixture).groupBy(*KEY, "path")
    token_counts = by_document.agg(
        F.max("row.doc_id").alias("doc_id"), F.max("n_tokens").alias("n_tokens")
    )
    return checkpoint_and_release_shuffles(token_counts.filter("n_tokens > 0"))


def _allocate_budgets(token_counts: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Sum capacities from the leaves to the root, then allocate the budget top-down."""
    leaves = checkpoint_and_release_shuffles(
        token_counts.groupBy("path").agg(F.sum("n_tokens").alias("tokens"))
    )
    weights = [
        level.weight_of(col("path")[depth])
        for depth, level in enumerate(mixture.levels)
    ]
    is_eligible = array_min(array(*weights)) > 0
    capacity = F.sum(when(is_eligible, col("tokens") * mixture.max_epochs)).alias(
        "capacity"
    )

    requested_tokens = (
        F.sum("tokens") if mixture.tokens is None else lit(mixture.tokens).cast("long")
    )
    nodes = leaves.groupBy(F.slice("path", 1, 0).alias("path")).agg(
        least(requested_tokens, capacity).alias("budget")
    )
    for depth, weight in enumerate(weights):
        by_subtree = leaves.filter(is_eligible).groupBy(
            F.slice("path", 1, depth + 1).alias("path")
        )
        children = by_subtree.agg(F.sum("tokens").alias("tokens"), capacity)
        children = children.withColumns(
            {"parent": F.slice("path", 1, depth), "weight": weight}
        )
        nodes = _split_parent_budget(
            children.join(
                nodes.selectExpr("path AS parent", "budget AS parent_budget"), "parent"
            )
        )
    return nodes


def _split_parent_budget(children: DataFrame) -> DataFrame:
    """Allocate ``min(capacity, rate * weight)`` to each child, at the common rate that spends its parent's budget.

    This is weighted water-filling. Siblings are sorted by the rate at which they saturate. Assuming that only the
    preceding siblings are saturated gives a lower bound on the rate, so the largest such bound is the true rate.
    """
    sibling_window = Window.partitionBy("parent")
    saturation_rate = col("capacity") / col("weight")
    preceding_window = sibling_window.orderBy(saturation_rate, "path").rowsBetween(
        Window.unboundedPreceding, -1
    )
    remaining_window = sibling_window.orderBy(
        saturation_rate.desc(), desc("path")
    ).rowsBetween(Window.unboundedPreceding, 0)
    preceding_capacity = coalesce(F.sum("capacity").over(preceding_window), lit(0))
    shares = children.withColumn(
        "rate",
        (col("parent_budget") - preceding_capacity)
        / F.sum("weight").over(remaining_window),
    )
    shares = shares.withColumn(
        "share", F.max("rate").over(sibling_window) * col("weight")
    )
    shares = shares.withColumn(
        "whole", floor(least("share", col("capacity").cast("double")))
    )

    # Use the largest remainder method to distribute tokens lost to rounding among children with spare capacity.
    has_capacity = col("whole") < col("capacity")
    rank = row_number().over(
        sibling_window.orderBy(~has_capacity, col("whole") - col("share"), "path")
    )
    rounds_up = has_capacity & (
        rank <= col("parent_budget") - F.sum("whole").over(sibling_window)
    )
    return shares.select(
        "path", "tokens", (col("whole") + rounds_up.cast("long")).alias("budget")
    )


def _sample_documents(token_counts: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Sample up to each leaf's budget. Full epochs include every document, so only the final partial epoch is sorted."""

    def draw_order(epoch_col: str) -> Column:
        return xxhash64(lit(mixture.seed), epoch_col, *KEY)

    budgets = _allocate_budgets(token_counts, mixture).filter("budget > 0")
    budgets = checkpoint_and_release_shuffles(
        budgets.selectExpr(
            "path", "int(budget div tokens) AS last_epoch", "budget % tokens AS rest"
        )
    )
    ranked = join_dimension(
        token_counts, budgets, "path", "doc_key", "inner"
    ).withColumn("rank", draw_order("last_epoch"))
    sort_keys = ["rank", *KEY]
    preceding_tokens = RunningAggregate(F.sum, col("n_tokens"), WindowFrame.BEFORE)
    running_totals = with_running_aggregates(
        in_blocks(ranked, ["path", *sort_keys]),
        ["path"],
        sort_keys,
        before=preceding_tokens,
    )

    running_totals = running_totals.withColumn(
        "epoch", explode(sequence(lit(0), "last_epoch"))
    )
    last_epoch_tokens = least("n_tokens", col("rest") - coalesce("before", lit(0)))
    tokens_taken = when(col("epoch") < col("last_epoch"), col("n_tokens")).otherwise(
        last_epoch_tokens
    )
    samples = running_totals.withColumns(
        {"tokens_taken": tokens_taken, "draw_order": draw_order("epoch")}
    ).filter("tokens_taken > 0")
    return samples.select(
        *KEY, "doc_id", "path", "n_tokens", "epoch", "tokens_taken", "draw_order"
    )
