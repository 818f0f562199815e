"""Market basket analysis to find parts that are often ordered together and could be stocked as kits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import get

from stocktide.functions.order_lines import STATUSES, OrderStatuses
from stocktide.operators.itemsets import find_frequent_itemsets


def frequent_kits(
    orders: DataFrame, min_estimates: int = 5, statuses: OrderStatuses = STATUSES
) -> DataFrame:
    """Find pairs and triples of parts that co-occur on the firm lines of at least ``min_estimates`` estimates.

    ``lift`` is the ratio of an itemset's observed frequency to that expected if its parts were ordered independently.
    """
    basket_items = (
        orders.filter(statuses.is_firm())
        .selectExpr("estimate_no AS basket", "part_no AS item")
        .dropna()
    )
    part_columns = (
        get("items", index).alias(name)
        for index, name in enumerate(("part_a", "part_b", "part_c"))
    )
    return find_frequent_itemsets(basket_items, min_estimates).select(
        *part_columns, "baskets", "lift"
    )
