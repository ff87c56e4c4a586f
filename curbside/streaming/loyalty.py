"""Incrementally update each member's sales and visited locations from orders and corrections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbside.models.incremental import ORDER_KEY, OrderUpdate
from curbside.operators.joins import BatchKeys
from curbside.scratch import materialize, materialize_as_parquet
from curbside.sources.keyed import KeyedTable, cluster_by_key
from curbside.sources.tables import Warehouse
from curbside.streaming.batches import has_batch, start_foreach_batch, stream_table

LOYALTY_TABLE = "live_loyalty_metrics"
ORDERS_TABLE = "live_loyalty_metrics_orders"
_MEMBER_KEY = ["customer_id"]
_VERSION_COLUMNS = ("loaded_at", "order_total", "customer_id", "location_id")
_VISIT_TOTAL_COLUMNS = ("orders", "priced_orders", "sales")


def start_loyalty_metrics(
    orders: DataFrame,
    customer_loyalty: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains one metrics row per member with a current order.

    A correction retracts the previous order version and adds the new one. Each member's row stores
    per-location totals for this purpose, so a member's order history is never rescanned.
    The set of members is fixed for the lifetime of the tables.
    """
    metrics = KeyedTable(stream_table(warehouse, LOYALTY_TABLE), _MEMBER_KEY)
    order_versions = KeyedTable(stream_table(warehouse, ORDERS_TABLE), ORDER_KEY)
    members = materialize_as_parquet(
        cluster_by_key(customer_loyalty.select(*_MEMBER_KEY), _MEMBER_KEY)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Order versions are committed last, so a replayed batch retracts the same versions.
        if has_batch(order_versions.log, batch_id):
            return
        update = OrderUpdate(
            order_versions,
            batch_df.select(*ORDER_KEY, *_VERSION_COLUMNS),
            _VERSION_COLUMNS,
        )
        if not has_batch(metrics.log, batch_id):
            deltas = _to_signed_deltas(update.current, "+").unionByName(
                _to_signed_deltas(update.replaced, "-")
            )
            visits = materialize(_aggregate_visits(deltas))
            customer_keys = BatchKeys.of(visits, _MEMBER_KEY)
            visits = visits.join(
                customer_keys.restrict(members), _MEMBER_KEY, "left_semi"
            )
            if metrics.log.exists():
                visits = visits.unionByName(
                    _explode_stored_visits(metrics.lookup(customer_keys))
                )
            metrics.upsert(_summarize(visits), batch_id)
        update.commit(batch_id)

    return start_foreach_batch(
        orders, warehouse, LOYALTY_TABLE, process_batch, trigger_interval
    )


def read_loyalty_metrics(warehouse: Warehouse) -> DataFrame:
    """Read the current metrics, excluding members whose orders have all been retracted."""
    metrics = KeyedTable(warehouse.table(LOYALTY_TABLE), _MEMBER_KEY)
    return metrics.read().where("order_count > 0").drop("visits")


def _to_signed_deltas(orders: DataFrame, sign: str) -> DataFrame:
    return orders.selectExpr(
        "customer_id",
        "location_id",
        f"{sign}1 AS orders",
        f"{sign}int(order_total IS NOT NULL) AS priced_orders",
        f"{sign}order_total AS sales",
    )


def _aggregate_visits(partials: DataFrame) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in _VISIT_TOTAL_COLUMNS)
    return partials.groupBy("customer_id", "location_id").agg(*totals)


def _explode_stored_visits(member_metrics: DataFrame) -> DataFrame:
    return member_metrics.select("customer_id", F.inline("visits"))


def _summarize(partials: DataFrame) -> DataFrame:
    def collect_if_visited(value: Column) -> Column:
        return F.collect_list(F.when(F.col("orders") > 0, value))

    return (
        _aggregate_visits(partials)
        .groupBy("customer_id")
        .agg(
            F.sum("orders").alias("order_count"),
            F.expr("sum(sales) FILTER (WHERE priced_orders > 0) AS total_sales"),
            F.sort_array(collect_if_visited(F.col("location_id"))).alias(
                "visited_location_ids_array"
            ),
            collect_if_visited(F.struct("location_id", *_VISIT_TOTAL_COLUMNS)).alias(
                "visits"
            ),
        )
    )
