"""Project daily closing stock per part: opening stock plus arrivals minus firm orders.

Movements are aggregated by part and day before any join, so even a high-volume part has at most one
row per horizon day. Balances are stored as *steps* (date ranges with a constant balance) and are
exploded to daily rows only at the end, so the dense grid is never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    datediff,
    equal_null,
    explode,
    lead,
    lit,
    sequence,
)

from stocktide.functions.aggregates import total
from stocktide.functions.display import is_month_end
from stocktide.functions.order_lines import STATUSES, OrderStatuses, ship_day, ships_in
from stocktide.horizon import DEFAULT_BUSINESS_DATE, Period, planning_horizon
from stocktide.operators.reshape import union_by_name
from stocktide.operators.skew import join_dimension
from stocktide.plans.stock.parts import (
    apply_aliases,
    join_master_attributes,
    exclude_parts,
    filter_known_parts,
)
from stocktide.session import shuffle_partitions
from stocktide.sources.store import Snapshot
from stocktide.sources.tables import ALIASES, EXCLUSIONS, read_tables
from stocktide.specs import ORDERS, PRODUCTS, SHIPMENTS


@dataclass(frozen=True)
class StockPlan:
    """Input tables and business rules for a stock projection."""

    orders: DataFrame
    shipments: DataFrame
    products: DataFrame
    aliases: DataFrame
    exclusions: DataFrame
    as_of: date = DEFAULT_BUSINESS_DATE
    days: int = 180
    statuses: OrderStatuses = STATUSES

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str, **rules) -> StockPlan:
        """Create a plan from the tables, aliases and exclusions stored in ``data_dir``."""
        table_names = (ORDERS.name, SHIPMENTS.name, PRODUCTS.name, ALIASES, EXCLUSIONS)
        return cls(*read_tables(spark, data_dir, *table_names), **rules)

    @classmethod
    def from_snapshot(
        cls, tables: Snapshot, aliases: DataFrame, exclusions: DataFrame, **rules
    ) -> StockPlan:
        """Create a plan from a snapshot of the store at a single commit."""
        dfs = (tables.read(spec.name) for spec in (ORDERS, SHIPMENTS, PRODUCTS))
        return cls(*dfs, aliases, exclusions, **rules)

    @property
    def horizon(self) -> Period:
        return planning_horizon(self.as_of, self.days)

    def merge_parts(self, df: DataFrame) -> DataFrame:
        """Drop unknown and excluded parts, then map to merged part numbers. Assumes few rows per part.

        Both filters apply to the original part number, so a variant can map to a main part that is
        itself excluded or missing from the product master.
        """
        return apply_aliases(
            exclude_parts(filter_known_parts(df, self.products), self.exclusions),
            self.aliases,
        )

    def merge_lines(self, df: DataFrame, id_col: str) -> DataFrame:
        """Skew-tolerant :meth:`merge_parts` for order lines or shipments, where one part may have most rows."""
        merged = join_dimension(
            df,
            self.part_map().select("part_no", "merged_no"),
            "part_no",
            id_col,
            "inner",
        )
        return merged.drop("part_no").withColumnRenamed("merged_no", "part_no")

    def part_map(self) -> DataFrame:
        """Return the non-excluded master rows, each with the ``merged_no`` it is reported under."""
        included_parts = exclude_parts(self.products, self.exclusions).withColumn(
            "own_no", col("part_no")
        )
        return (
            apply_aliases(included_parts, self.aliases)
            .withColumnRenamed("part_no", "merged_no")
            .withColumnRenamed("own_no", "part_no")
        )

    def opening(self) -> DataFrame:
        """Return each master part's opening stock as a movement on the first day of the horizon."""
        day = lit(self.horizon.start)
        return self.products.select(
            "part_no",
            day.alias("day"),
            col("month_end_stock").cast("long").alias("units"),
        )

    def arrivals(self) -> DataFrame:
        """Return shipments due within the horizon, regardless of status."""
        return self.shipments.filter(self.horizon.holds("eta")).select(
            "part_no", col("eta").alias("day"), col("qty").cast("long").alias("units")
        )

    def departures(self, condition: Column | None = None) -> DataFrame:
        """Return order lines shipping within the horizon as negative movements.

        ``condition`` selects the lines to include and defaults to firm orders.
        """
        condition = self.statuses.is_firm() if condition is None else condition
        return self.orders.filter(condition & ships_in(self.horizon)).select(
            "part_no",
            ship_day().alias("day"),
            (-col("quantity").cast("long")).alias("units"),
        )

    def movements(self) -> list[DataFrame]:
        return [self.opening(), self.arrivals(), self.departures()]

    def ledger(self, *movements: DataFrame) -> DataFrame:
        """Union the movements and sum each measure column by merged part and day."""
        df = union_by_name(movements)
        sums = [
            total(name).alias(name)
            for name in df.columns
            if name not in ("part_no", "day")
        ]
        return (
            self.merge_parts(df.groupBy("part_no", "day").agg(*sums))
            .groupBy("part_no", "day")
            .agg(*sums)
        )

    def steps(self) -> DataFrame:
        """Return each merged part's ``balance`` from ``day`` through ``last_day``, covering the horizon."""
        ledger = self.ledger(*self.movements())
        # Set the partition count explicitly: Spark would size tasks by the row count before the explode into days.
        return running_balance(
            ledger.repartition(shuffle_partitions(ledger.sparkSession), "part_no"),
            self.horizon,
        )


def part_day_window() -> WindowSpec:
    """Return a window partitioned by part and ordered by day. Partitions hold at most one row per horizon day."""
    return Window.partitionBy("part_no").orderBy("day")


def running_balance(ledger: DataFrame, horizon: Period) -> DataFrame:
    """Convert a ledger to steps using a running sum of ``units``. Balances are not clamped at zero."""
    window = part_day_window()
    last_day = coalesce(date_sub(lead("day").over(window), 1), lit(horizon.end))
    return ledger.withColumns(
        {"balance": F.sum("units").over(window), "last_day": last_day}
    )


def step_duration_days() -> Column:
    """Return a step's duration in days, including both endpoints."""
    return datediff("last_day", "day") + 1


def expand_steps_to_days(steps: DataFrame) -> DataFrame:
    """Explode each step into one row per day."""
    return steps.withColumn("day", explode(sequence("day", "last_day"))).drop(
        "last_day"
    )


def project_inventory(plan: StockPlan) -> DataFrame:
    """Return the balance per merged part and day, with the model and month-end and shortage flags."""
    return expand_steps_to_days(
        join_master_attributes(plan.steps(), plan.products, "model")
    ).select(
        "part_no",
        "day",
        "model",
        "balance",
        is_month_end("day").alias("is_month_end"),
        (col("balance") < 0).alias("is_short"),
    )


def compare_projections(old_plan: StockPlan, new_plan: StockPlan) -> DataFrame:
    """Return each part's minimum balance under both plans and the number of days the balances differ.

    The plans must have the same horizon.
    """

    def build_ledger(plan: StockPlan, units_col: str) -> DataFrame:
        return plan.ledger(*plan.movements()).withColumnRenamed("units", units_col)

    combined = (
        build_ledger(old_plan, "units")
        .unionByName(build_ledger(new_plan, "new_units"), allowMissingColumns=True)
        .repartition("part_no")
        .groupBy("part_no", "day")
        .agg(F.sum("units").alias("units"), F.sum("new_units").alias("new_units"))
    )
    steps = running_balance(combined, old_plan.horizon).withColumn(
        "new_balance", F.sum("new_units").over(part_day_window())
    )
    return steps.groupBy("part_no").agg(
        F.min("balance").alias("old_lowest"),
        F.min("new_balance").alias("new_lowest"),
        total(step_duration_days(), ~equal_null("balance", "new_balance"))
        .cast("int")
        .alias("changed_days"),
    )
