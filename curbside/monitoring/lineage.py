"""Root cause analysis that traces skipped runs to upstream failures."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.operators.frames import union_by_name
from curbside.operators.joins import salted_join
from curbside.operators.skew import find_hot_keys
from curbside.scratch import materialize

FAILED_STATUSES = ("error", "runtime error")
# Union and materialize the visited BFS levels at this count to keep each query plan small.
_MAX_SEPARATE_LEVELS = 8


def root_causes(runs: DataFrame) -> DataFrame:
    """Pair each skipped run with every upstream failure reachable through skipped runs only.

    Uses a multi-source breadth-first search from all failures, with one join per level, so `hops`
    is the shortest distance and the search terminates on cycles. A skipped run with no root cause
    appears once, with null cause columns.
    """
    status = F.lower("status")
    skipped_runs = runs.where(status == "skipped")
    edges = materialize(
        skipped_runs.selectExpr(
            "invocation_id",
            "model_execution_id",
            "unique_id",
            "explode(array_distinct(depends_on_nodes)) AS parent",
        )
    )
    frontier = runs.where(status.isin(*FAILED_STATUSES)).selectExpr(
        "invocation_id",
        "unique_id",
        "model_execution_id AS cause_execution_id",
        "unique_id AS cause_unique_id",
    )
    parent_keys = ["invocation_id", "parent"]
    pair_keys = ["model_execution_id", "cause_execution_id"]
    hot_keys = find_hot_keys(edges, parent_keys)
    levels = []
    for hops in count(1):
        parents = frontier.selectExpr(
            "invocation_id",
            "unique_id AS parent",
            "cause_execution_id",
            "cause_unique_id",
        )
        children = salted_join(edges, parents, parent_keys, hot_left=hot_keys).drop(
            "parent"
        )
        if levels:
            children = children.join(
                union_by_name(levels).select(*pair_keys), pair_keys, "left_anti"
            )
        frontier = materialize(children.distinct().withColumn("hops", F.lit(hops)))
        levels.append(frontier)
        if frontier.isEmpty():
            break
        if len(levels) == _MAX_SEPARATE_LEVELS:
            levels = [materialize(union_by_name(levels))]
    causes = union_by_name(levels).select(*pair_keys, "cause_unique_id", "hops")
    return skipped_runs.select("model_execution_id", "unique_id").join(
        causes, pair_keys[0], "left"
    )
