"""Propagate values through weighted graphs for a fixed number of iterations.

``nodes`` has one row per ``network`` and ``node`` with its initial ``value`` and a constant ``base``; ``links`` has
``network``, ``source``, ``target`` and ``weight``. Each iteration sets::

    value[node] = base[node] + sum(weight * value[source] for its incoming links) + sum(spread * value over its network)

The last term applies only if ``nodes`` has a ``spread`` column: the fraction of a node's value redistributed to every
node in its network, which avoids storing those links explicitly. Links from unknown nodes are ignored. Other columns
of ``nodes`` are passed through.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from matchflow.functions.play import sum_partial_aggregates
from matchflow.operators.skew import fits_broadcast, lookup_join, salted_join
from matchflow.settings import TASK_GRAPH_LINKS
from matchflow.storage.workspace import materialize

_NODE_KEY = ["network", "node"]
_ITERATIONS_PER_CHECKPOINT = 5


def propagate(nodes: DataFrame, links: DataFrame, iterations: int) -> DataFrame:
    """Propagate values within a single task for each small network and with distributed joins for large ones.

    Both DataFrames are read several times and should be cheap to compute.
    """
    max_links = TASK_GRAPH_LINKS.of(links.sparkSession)
    large_networks = (
        links.groupBy("network")
        .count()
        .filter(col("count") > max_links)
        .select("network")
    )
    if large_networks.isEmpty():
        return propagate_in_tasks(nodes, links, iterations)
    small_dfs = [
        lookup_join(df, large_networks, "network", "left_anti") for df in (nodes, links)
    ]
    large_dfs = [
        materialize(lookup_join(df, large_networks, "network", "left_semi"))
        for df in (nodes, links)
    ]
    return propagate_in_tasks(*small_dfs, iterations).unionByName(
        propagate_with_joins(*large_dfs, iterations)
    )


def propagate_in_tasks(
    nodes: DataFrame, links: DataFrame, iterations: int
) -> DataFrame:
    """Shuffle each network to one task and run all iterations there. Only for networks known to be small."""

    def propagate_network(node_table: pa.Table, link_table: pa.Table) -> pa.Table:
        endpoint_indices = [
            pc.index_in(link_table[endpoint], node_table["node"])
            for endpoint in ("source", "target")
        ]
        is_valid_link = pc.and_(*map(pc.is_valid, endpoint_indices))
        source, target, weight = (
            column.filter(is_valid_link).to_numpy()
            for column in (*endpoint_indices, link_table["weight"])
        )
        base = node_table["base"].to_numpy()
        values = node_table["value"].to_numpy()
        spread = (
            node_table["spread"].to_numpy()
            if "spread" in node_table.column_names
            else np.zeros_like(base)
        )
        for _ in range(iterations):
            values = (
                base
                + np.bincount(target, weight * values[source], len(values))
                + np.sum(spread * values)
            )
        return node_table.set_column(
            node_table.column_names.index("value"), "value", pa.array(values)
        )

    # Links are usually derived from the nodes. Re-alias the columns to avoid ambiguous self-join references.
    grouped_nodes, grouped_links = (
        df.toDF(*df.columns).groupBy("network") for df in (nodes, links)
    )
    return grouped_nodes.cogroup(grouped_links).applyInArrow(
        propagate_network, nodes.schema
    )


def propagate_with_joins(
    nodes: DataFrame, links: DataFrame, iterations: int
) -> DataFrame:
    """Propagate values in networks of any size with a join and an aggregation per iteration.

    Lineage is truncated periodically. Both DataFrames are read in every iteration and should be materialized.
    """
    outgoing_links = links.withColumnRenamed("source", "node")
    base_values = nodes.withColumn("value", col("base"))
    has_spread = "spread" in nodes.columns
    state_cols = ["spread", "value"] if has_spread else ["value"]
    can_broadcast = has_spread and fits_broadcast(_sum_redistributed_values(nodes))
    values = nodes
    for iteration in range(1, iterations + 1):
        base_contribs = base_values
        if has_spread:
            totals = _sum_redistributed_values(values)
            base_contribs = (
                base_values.join(broadcast(totals), "network")
                if can_broadcast
                else salted_join(base_values, totals, "network")
            )
            base_contribs = base_contribs.withColumn("value", expr("value + shared"))
        link_contribs = outgoing_links.join(values, _NODE_KEY).selectExpr(
            "network", "target AS node", "weight * value AS value"
        )
        values = (
            base_contribs.select(*_NODE_KEY, *state_cols)
            .unionByName(link_contribs, allowMissingColumns=True)
            .groupBy(*_NODE_KEY)
            .agg(*sum_partial_aggregates(*state_cols))
        )
        # Redistribution reads the previous values twice, which would double the plan size in every iteration.
        if iteration < iterations and (
            has_spread or iteration % _ITERATIONS_PER_CHECKPOINT == 0
        ):
            values = materialize(values)
    return nodes.drop(*state_cols).join(values, _NODE_KEY).select(*nodes.columns)


def _sum_redistributed_values(values: DataFrame) -> DataFrame:
    """Compute, per network, the redistributed value that each of its nodes receives."""
    return values.groupBy("network").agg(expr("sum(spread * value) AS shared"))
