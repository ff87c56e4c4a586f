"""Views of the run log, which has one row for each node of each invocation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.columns import named
from curbside.functions.times import parse_timestamp, periods_between
from curbside.operators.joins import materialize_lookup, join_summary
from curbside.operators.windows import SplitWindow

BUILD_NODE_TYPES = ("model", "lookup", "snapshot")
TEST_TYPES = ("data_test", "anomaly_detection", "schema_change")


def model_run_results(runs: DataFrame) -> DataFrame:
    """Return the runs of existing models, lookups and snapshots, with node metadata.

    Model runs are also ranked by recency, where 1 is a model's latest run, and flagged if they
    belong to the first or last invocation of the day.
    """
    build_runs = runs.where(
        named("resource_type").isin(*BUILD_NODE_TYPES) & F.isnotnull("node")
    ).selectExpr(
        "model_execution_id",
        "resource_type",
        "unique_id",
        "invocation_id",
        "generated_at",
        "status",
        "full_refresh",
        "execution_time",
        "node.schema_name",
        "node.owner",
        "coalesce(materialization, if(resource_type = 'model', node.materialization, NULL))"
        " AS materialization",
    )
    order_by = ["generated_at", "model_execution_id"]
    day = F.expr("left(generated_at, 10)")
    model_runs = build_runs.where("resource_type = 'model'").withColumn("day", day)
    daily_bounds = model_runs.groupBy("day").agg(
        F.min_by("invocation_id", F.struct(*order_by)).alias("first"),
        F.max_by("invocation_id", F.struct(*order_by)).alias("last"),
    )
    recency_window = SplitWindow.fit(
        model_runs, ["unique_id"], order_by, descending=True
    )
    numbered = recency_window.with_columns(
        model_runs, {"index": recency_window.row_number()}
    )
    ranked = join_summary(
        numbered, materialize_lookup(daily_bounds), ["day"]
    ).selectExpr(
        *build_runs.columns,
        "index AS model_invocation_reverse_index",
        "invocation_id = first AS is_the_first_invocation_of_the_day",
        "invocation_id = last AS is_the_last_invocation_of_the_day",
    )
    return ranked.unionByName(
        build_runs.where("resource_type != 'model'"), allowMissingColumns=True
    )


def job_run_results(invocations: DataFrame) -> DataFrame:
    """Aggregate invocations into the start, end and duration (seconds) of each scheduled job run."""
    return (
        invocations.where("job_id IS NOT NULL")
        .groupBy(
            F.expr("job_name AS name"),
            F.expr("job_id AS id"),
            F.expr("job_run_id AS run_id"),
        )
        .agg(
            F.min(parse_timestamp("run_started_at")).alias("run_started_at"),
            F.max(parse_timestamp("run_completed_at")).alias("run_completed_at"),
        )
        .withColumn(
            "run_execution_time",
            periods_between("second", "run_started_at", "run_completed_at"),
        )
    )


def alerts(runs: DataFrame, warnings: bool = True, skips: bool = False) -> DataFrame:
    """Return one alert per unsuccessful check, model run or source freshness check, in one scan.

    `alert_type` is a test type, 'model' or 'source_freshness'. `warnings` enables alerts for
    checks that only warn, and `skips` enables them for skipped checks and models.
    """
    ignored_statuses = [] if skips else ["skipped"]

    def status_not_in(*statuses: str) -> Column:
        return ~F.lower("status").isin(*statuses)

    resource_type = named("resource_type")
    has_node = F.isnotnull("node")
    is_check = (resource_type == "test") & named("test_type").isin(*TEST_TYPES)
    is_model_or_snapshot = resource_type.isin("model", "snapshot") & has_node
    check_failed = status_not_in(
        "pass", *ignored_statuses, *([] if warnings else ["warn"])
    )
    alert_type = (
        F.when(is_check & check_failed, named("test_type"))
        .when(
            is_model_or_snapshot & status_not_in("success", *ignored_statuses), "model"
        )
        .when(
            (resource_type == "source") & has_node & status_not_in("pass"),
            "source_freshness",
        )
    )
    return runs.select(
        F.expr("model_execution_id AS alert_id"),
        alert_type.alias("alert_type"),
        "unique_id",
        parse_timestamp("generated_at").alias("detected_at"),
        "status",
        "message",
        "failures",
        "node.schema_name",
        "node.owner",
        "node.tags",
    ).where("alert_type IS NOT NULL")
