"""Bipartite maximum flow from sources (``giver``) to sinks (``taker``) along allowed routes.

Uses the push-relabel algorithm (Goldberg and Tarjan, 1988), processing all sinks in each iteration. The initial
preflow assigns all supply to sinks. A sink's ``level`` is a lower bound on the reroutings needed to reach a sink
with residual capacity. Sinks with excess push units back to be rerouted one level down. Once every such sink in
a network (connected component) is above an empty level, no excess can reach residual capacity, and the network
is excluded from further iterations (the gap heuristic).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number, struct, when, xxhash64

from stocktide.operators.graphs import connected_components
from stocktide.operators.ordering import (
    RunningAggregate,
    WindowFrame,
    in_blocks,
    with_running_aggregates,
)
from stocktide.operators.reshape import union_by_name
from stocktide.operators.skew import find_hot_keys, join_dimension
from stocktide.session import release_materialized, materialize

_ROUTE_KEYS = ["giver", "taker"]


def solve_max_flow(routes: DataFrame) -> DataFrame:
    """Assign ``units`` to distinct routes ``(giver, taker, spare, need)`` to maximize total flow.

    A source sends at most its ``spare`` and a sink receives at most its ``need``. Both must be positive, and no
    node may be both a source and a sink. Each network's result depends only on its own routes, at any input size.
    """
    solver, final_flows = _MaxFlowSolver(routes), []
    flows, sinks = solver.start()
    while True:
        previous_sinks = sinks
        sinks = materialize(solver.raise_levels(flows, sinks))
        unconverged = materialize(_find_unconverged_networks(sinks))
        unconverged_flags = unconverged.withColumn("is_open", lit(True))
        pushes = solver.take_excess(
            flows,
            join_dimension(sinks, unconverged_flags, "network", "taker").fillna(
                {"is_open": False}
            ),
        )
        retained = pushes.selectExpr(*_ROUTE_KEYS, "units - taken AS units", "is_open")
        final_flows.append(materialize(retained.filter("NOT is_open").drop("is_open")))
        if unconverged.isEmpty():
            release_materialized(previous_sinks, sinks, unconverged, flows, pushes)
            return union_by_name(final_flows)
        rerouted = pushes.filter("taken > 0").selectExpr(
            "giver", "option.taker", "taken AS units", "is_open"
        )
        updated_flows = (
            retained.union(rerouted)
            .filter("is_open")
            .groupBy(_ROUTE_KEYS)
            .agg(F.sum("units").alias("units"))
        )
        previous_flows = flows
        flows = materialize(updated_flows)
        release_materialized(previous_sinks, unconverged, previous_flows, pushes)


class _MaxFlowSolver:
    """Steps of a push-relabel iteration. Routes are never added, so hot source and sink keys are computed once."""

    def __init__(self, routes: DataFrame) -> None:
        self._routes = routes
        self._hot = {key: find_hot_keys(routes, key) for key in _ROUTE_KEYS}

    def _attach(
        self, flows: DataFrame, dimension: DataFrame, join_key: str
    ) -> DataFrame:
        (other_key,) = set(_ROUTE_KEYS) - {join_key}
        return join_dimension(
            flows, dimension, join_key, other_key, hot=self._hot[join_key]
        )

    def start(self) -> tuple[DataFrame, DataFrame]:
        """Return the initial preflow and the sinks, at level 0 and labelled with their network.

        Each source initially sends its entire supply to its first sink in sort order.
        """
        initial_sinks = self._routes.groupBy("giver").agg(
            F.min("taker").alias("first_choice")
        )
        flows = self._attach(self._routes, initial_sinks, "giver")
        networks = connected_components(
            self._routes.selectExpr("giver AS a", "taker AS b")
        ).toDF("taker", "network")
        sinks = self._routes.groupBy("taker").agg(
            F.min("need").alias("need"), lit(0).alias("level")
        )
        units_sql = "IF(taker = first_choice, spare, 0) AS units"
        return materialize(flows.selectExpr(*_ROUTE_KEYS, units_sql)), sinks.join(
            networks, "taker"
        )

    def _with_lowest_option(self, flows: DataFrame, sinks: DataFrame) -> DataFrame:
        """Add ``option`` to each route: the lowest-level sink adjacent to the route's source."""
        lowest_sink = F.min(struct("level", xxhash64(*_ROUTE_KEYS), "taker")).alias(
            "option"
        )
        options = (
            self._attach(flows, sinks.select("taker", "level"), "taker")
            .groupBy("giver")
            .agg(lowest_sink)
        )
        return self._attach(flows, options, "giver")

    def raise_levels(self, flows: DataFrame, sinks: DataFrame) -> DataFrame:
        """Relabel each saturated sink to one level above the lowest sink that its inflow can be rerouted to."""
        min_reroute_level = F.min(when(col("units") > 0, col("option.level"))).alias(
            "exit"
        )
        inflow = (
            self._with_lowest_option(flows, sinks)
            .groupBy("taker")
            .agg(F.sum("units").alias("received"), min_reroute_level)
        )
        state_exprs = (
            "IF(received >= need, exit + 1, 0) AS level",
            "greatest(received - need, 0) AS excess",
        )
        return sinks.join(inflow, "taker").selectExpr(
            "network", "taker", "need", *state_exprs
        )

    def take_excess(self, flows: DataFrame, sinks: DataFrame) -> DataFrame:
        """Allocate each sink's excess across its routes in source order, as the column ``taken``.

        In unconverged networks, only flow that can be pushed to a lower level is eligible.
        """
        routes = self._attach(self._with_lowest_option(flows, sinks), sinks, "taker")
        movable = expr("IF(is_open AND option.level >= level, 0, units)")
        blocks = in_blocks(routes.withColumn("movable", movable), ["taker", "giver"])
        running_totals = with_running_aggregates(
            blocks,
            ["taker"],
            ["giver"],
            ahead=RunningAggregate(F.sum, col("movable"), WindowFrame.BEFORE),
        )
        taken_sql = "least(movable, greatest(excess - zeroifnull(ahead), 0)) AS taken"
        pushes = materialize(
            running_totals.selectExpr(
                *_ROUTE_KEYS, "units", "option", "is_open", taken_sql
            )
        )
        release_materialized(blocks)
        return pushes


def _find_unconverged_networks(sinks: DataFrame) -> DataFrame:
    """Return networks where a sink with excess has no empty level below it. An iteration adds at most one level."""
    levels = sinks.groupBy("network", "level").agg(F.max("excess").alias("excess"))
    ranked_levels = levels.withColumn(
        "rungs", row_number().over(Window.partitionBy("network").orderBy("level"))
    )
    return (
        ranked_levels.filter("excess > 0 AND rungs = level + 1")
        .select("network")
        .distinct()
    )
