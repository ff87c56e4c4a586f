"""Incrementally updated tables that handle late-arriving and corrected orders."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.arithmetic import or_zero
from curbside.functions.columns import named
from curbside.functions.dates import date_of
from curbside.functions.times import in_range, time_add, time_trunc, wall_clock
from curbside.models.marts import join_known_locations
from curbside.operators.dedupe import latest_per_key
from curbside.operators.joins import BatchKeys
from curbside.scratch import materialize
from curbside.sources.changes import merge_rows
from curbside.sources.keyed import KeyedTable
from curbside.sources.tables import Progress, Warehouse

ORDER_KEY = ["order_id"]


def order_table(warehouse: Warehouse, name: str) -> KeyedTable:
    """Return a keyed table that holds the current version of each order."""
    return KeyedTable(warehouse.table(name), ORDER_KEY)


def merge_monthly_loads(
    target: KeyedTable, orders: DataFrame, version_cols: Sequence[str]
) -> DataFrame:
    """Upsert orders in monthly batches by `loaded_at`, oldest first, and return the target.

    A restart reprocesses the last merged month, which may have received more rows.
    """
    if watermark := target.log.progress():
        orders = orders.where(named("loaded_at") >= wall_clock(F.lit(watermark)))
    months = orders.select(time_trunc("month", "loaded_at")).distinct().collect()
    for (month,) in sorted(months):
        batch = orders.where(in_range("loaded_at", month, time_add("month", 1, month)))
        target.upsert(latest_per_key(batch, ORDER_KEY, version_cols), month.isoformat())
    return target.read(if_missing=orders.schema)


class OrderUpdate:
    """A pending upsert of a batch of order versions into a table of current orders.

    `replaced` holds the stored versions of the orders in the batch, and `current` holds the
    latest version of each, whether stored or incoming. Versions are ranked by `version_cols`, so
    out-of-order and duplicate deliveries do not affect the result. The table is not modified
    until `commit`.
    """

    def __init__(
        self, table: KeyedTable, batch: DataFrame, version_cols: Sequence[str]
    ):
        self._table = table
        self.current = latest = materialize(
            latest_per_key(batch, ORDER_KEY, version_cols)
        )
        self.replaced = latest.limit(0)
        if table.log.exists():
            self._arrived = BatchKeys.of(latest, ORDER_KEY)
            self.replaced = materialize(table.lookup(self._arrived))
            self.current = latest_per_key(
                latest.unionByName(self.replaced), ORDER_KEY, version_cols
            )

    def orders_where(self, condition: Column) -> DataFrame:
        """Return the orders that match `condition` after applying the update."""
        updates = self.current.where(condition)
        if not self._table.log.exists():
            return updates
        return merge_rows(
            self._table.where(condition), updates, ORDER_KEY, self._arrived.keys
        )

    def commit(self, progress: Progress) -> None:
        """Upsert the current versions and record `progress` as the input checkpoint."""
        self._table.upsert(self.current, progress)


class DailyLocationSales:
    """Daily order counts and sales by location, based on the current version of each order."""

    VERSION = ("loaded_at", "order_total", "order_ts", "location_id")

    def __init__(self, warehouse: Warehouse):
        self.sales = warehouse.table(
            "daily_location_sales",
            partition_by=named("order_date"),
            small_partitions=True,
        )
        self.orders = order_table(warehouse, "daily_location_sales_orders")

    def refresh(
        self,
        order_header: DataFrame,
        pos_location: DataFrame,
        until: datetime | None = None,
    ) -> None:
        """Process rows loaded since the last refresh and, if given, before `until`.

        Only date partitions affected by those rows or the versions they replace are overwritten.
        The watermark is the latest `loaded_at` actually read. It is committed last, so an
        interrupted refresh can safely be rerun.
        """
        batch = order_header.select(*ORDER_KEY, *self.VERSION)
        if watermark := self.orders.log.progress():
            batch = batch.where(named("loaded_at") >= wall_clock(F.lit(watermark)))
        if until is not None:
            batch = batch.where(named("loaded_at") < wall_clock(until))
        update = OrderUpdate(self.orders, batch, self.VERSION)
        affected_orders = update.current.unionByName(update.replaced)
        distinct_dates = F.collect_set(date_of("order_ts").cast("string"))
        max_loaded_at, days = affected_orders.agg(
            F.max("loaded_at"), distinct_dates
        ).first()
        if max_loaded_at is None and self.sales.exists():
            return
        orders = update.orders_where(_order_date_filter(days)).withColumn(
            "order_date", date_of("order_ts")
        )
        self.sales.replace_partitions(_daily_totals(orders, pos_location), days)
        update.commit(max_loaded_at and max_loaded_at.isoformat())


def _order_date_filter(days: Sequence[str]) -> Column:
    """Build a filter for orders on the given dates. The range predicate enables file skipping."""
    if not days:
        return F.lit(False)
    range_filter = in_range(
        "order_ts", F.lit(min(days)), time_add("day", 1, F.lit(max(days)))
    )
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    return range_filter & F.expr(f"date(order_ts) IN ({date_literals})")


def _daily_totals(orders: DataFrame, pos_location: DataFrame) -> DataFrame:
    totals = orders.groupBy("order_date", "location_id").agg(
        F.count("*").alias("order_count"),
        or_zero("sum(order_total)").alias("total_sales"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return join_known_locations(totals, pos_location.select("location_id")).select(
        *totals.columns
    )
