"""Entity resolution for delivery sites that are spelled differently across order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, length, lit, regexp_replace, when

from stocktide.functions.aggregates import most_frequent
from stocktide.functions.cells import clean_text
from stocktide.operators.graphs import connected_components
from stocktide.operators.skew import join_dimension
from stocktide.session import materialize

MIN_PHONE_DIGITS = 9


def delivery_site_clusters(orders: DataFrame) -> DataFrame:
    """Cluster order lines into sites using connected components over shared addresses and phone numbers.

    The graph links addresses to phone numbers rather than linking lines, so it scales with the number of sites.
    Each line maps to one node, its ``anchor``. A line with no address or phone number forms its own site.
    """
    digits = regexp_replace(clean_text("contact_phone"), "[^0-9]", "")
    phone = when(length("digits") >= MIN_PHONE_DIGITS, concat(lit("phone:"), "digits"))
    lines = materialize(
        orders.withColumns(
            {
                "address": concat(lit("address:"), clean_text("contact_address")),
                "digits": digits,
            }
        )
        .withColumns(
            {
                "phone": phone,
                "anchor": coalesce("address", phone, concat(lit("line:"), "line_id")),
            }
        )
        .select("line_id", "anchor", "phone", "recipient")
    )
    components = connected_components(
        lines.selectExpr("anchor AS a", "phone AS b")
    ).toDF("anchor", "site")

    def with_site(df: DataFrame) -> DataFrame:
        return join_dimension(df, components, "anchor", "line_id").withColumn(
            "site", coalesce("site", "anchor")
        )

    agg_exprs = (F.min("line_id").alias("line_id"), F.sum("lines").alias("lines"))
    sites = (
        with_site(
            lines.withColumn("lines", lit(1))
            .groupBy("anchor", "recipient")
            .agg(*agg_exprs)
        )
        .groupBy("site", "recipient")
        .agg(*agg_exprs)
        .groupBy("site")
        .agg(
            F.min("line_id").alias("site_id"),
            F.sum("lines").alias("site_lines"),
            most_frequent("recipient", "lines").alias("site_name"),
        )
    )
    return join_dimension(
        with_site(lines.select("line_id", "anchor")), sites, "site", "line_id"
    ).drop("site", "anchor")
