"""Connected components of a graph that is too large for one machine."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.groups import salted_join_groups
from curbside.llm.tasks import Columns, gathered, map_batches
from curbside.scratch import materialize_as_parquet

# Size of the edge shard that a task contracts at a time.
SHARD_BYTES = 16 << 20


def connected_components(links: DataFrame) -> DataFrame:
    """Map each node of a (`node`, `other`) edge list to the minimum node in its component.

    The minimum is returned as `other` and has no row of its own. In each iteration, tasks contract
    their local edges, and the small-star and large-star steps of Kiveris et al. (2014) propagate
    the result across tasks. No step increases the edge count, the number of iterations is
    logarithmic in practice, and no task collects a node's full adjacency list.
    """
    while True:
        links = materialize_as_parquet(_contract_edges(links))
        junctions = materialize_as_parquet(_find_junctions(links))
        if junctions.isEmpty():
            return links
        links = _large_star(_small_star(links, junctions), junctions)


def _contract_edges(links: DataFrame) -> DataFrame:
    oriented_edges = links.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    return map_batches(
        oriented_edges.distinct(),
        lambda batches: map(_find_local_components, gathered(batches, SHARD_BYTES)),
        "node long, other long",
    )


def _find_local_components(links: pa.Table) -> Columns:
    """Map each node to the minimum node reachable in its shard, by hooking and pointer jumping."""
    nodes, endpoints = np.unique(
        [column.to_numpy() for column in links.columns], return_inverse=True
    )
    parent = np.arange(len(nodes))
    while (is_unmerged := parent[endpoints[0]] != parent[endpoints[1]]).any():
        endpoints = parent[endpoints[:, is_unmerged]]
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
    is_non_root = nodes[parent] < nodes
    return {"node": nodes[is_non_root], "other": nodes[parent[is_non_root]]}


def _find_junctions(links: DataFrame) -> DataFrame:
    """Find nodes with a smaller neighbour and a degree above one. A star forest has none."""
    endpoints = links.selectExpr(
        "stack(2, node, other, other, NULL) AS (node, smaller)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.min("smaller").alias("least"), F.count("*").alias("n_rows")
    )
    return nodes.where("least IS NOT NULL AND n_rows > 1")


def _small_star(links: DataFrame, junctions: DataFrame) -> DataFrame:
    """Reconnect each junction's smaller neighbours to its minimum neighbour."""
    return salted_join_groups(links, junctions, "node", "left").selectExpr(
        "if(other > least, other, node) AS node", "coalesce(least, other) AS other"
    )


def _large_star(links: DataFrame, junctions: DataFrame) -> DataFrame:
    """Reconnect each junction's larger neighbours to its minimum neighbour."""
    joined = salted_join_groups(
        links, junctions.withColumnRenamed("node", "other"), "other", "left"
    )
    return joined.selectExpr("node", "coalesce(least, other) AS other")
