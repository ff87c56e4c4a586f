"""Sales and fleet reports built from order headers."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions import dates
from curbside.functions.arithmetic import MONEY, or_zero, safe_divide
from curbside.functions.columns import aliased, named
from curbside.functions.fiscal import FiscalCalendar
from curbside.functions.geo import UNITS_PER_MILE, haversine_distance
from curbside.functions.relative import RunClock
from curbside.functions.times import (
    convert_timezone,
    in_range,
    period_number,
    period_start,
    time_trunc,
)
from curbside.models.marts import join_known_locations
from curbside.operators.calendars import with_fiscal_periods
from curbside.operators.dedupe import latest_per_key
from curbside.operators.series import base_dates
from curbside.operators.windows import SplitWindow


def truck_travel(order_header: DataFrame, pos_location: DataFrame) -> DataFrame:
    """Aggregate stops, moves between locations and distance (miles and km) per truck and day.

    Each leg is attributed to the date of its destination stop, even if it started the day before.
    """
    locations = pos_location.select("location_id", "latitude", "longitude").dropna()
    sales = order_header.select("truck_id", "order_ts", "location_id").dropna()
    window = SplitWindow.fit(sales, ["truck_id"], ["order_ts", "double(location_id)"])
    stops = join_known_locations(window.gathered(sales).distinct(), locations)
    legs = window.with_columns(
        stops, {"origin": window.previous(F.struct(*locations.columns))}
    )
    distance = haversine_distance(
        "origin.latitude", "origin.longitude", "latitude", "longitude"
    )
    has_moved = F.expr("origin.location_id != location_id")
    return (
        legs.groupBy("truck_id", dates.date_of("order_ts").alias("order_date"))
        .agg(
            F.count("*").alias("stops"),
            F.count_if(has_moved).alias("moves"),
            or_zero(F.sum(F.when(has_moved, distance))).alias("miles"),
        )
        .withColumn("km", named("miles") * UNITS_PER_MILE["km"])
    )


def named_periods(clock: RunClock) -> dict[str, tuple[Column, Column]]:
    """Return the inclusive date range of each sales reporting period, relative to today."""
    days = {"today": 0, "yesterday": -1, "tomorrow": 1, "7_days_ago": -7}
    weeks = {"this_week": 0, "last_week": -1, "next_week": 1, "4_weeks_ago": -4}
    months = {"this_month": 0, "last_month": -1, "next_month": 1, "3_months_ago": -3}
    periods = {}
    for offsets, get_start, get_end in (
        (days, clock.n_days_away, dates.date_of),
        (weeks, clock.n_weeks_away, dates.iso_week_end),
        (months, clock.n_months_away, F.last_day),
    ):
        for name, offset in offsets.items():
            start = get_start(offset)
            periods[name] = (start, get_end(start))
    return periods


def _local_totals(
    orders: DataFrame, timezone: str, start_date: Column, end_date: Column
) -> DataFrame:
    """Aggregate `orders` and `sales` into 15-minute `local_time` buckets.

    The result covers at least the given local dates. Every UTC offset is a multiple of 15 minutes
    and less than a day, so orders are filtered and aggregated in UTC, and only the aggregated
    rows need time zone conversion.
    """
    local_time = convert_timezone(period_start("minute", "quarter_hour * 15"), timezone)
    return (
        orders.where(
            in_range("order_ts", F.date_sub(start_date, 1), F.date_add(end_date, 2))
        )
        .groupBy(
            F.floor(period_number("minute", "order_ts") / 15).alias("quarter_hour")
        )
        .agg(F.count("*").alias("orders"), F.sum("order_total").alias("sales"))
        .select(local_time.alias("local_time"), "orders", "sales")
    )


def hourly_sales(order_header: DataFrame, clock: RunClock, days_back: int) -> DataFrame:
    """Return zero-filled orders and sales per local hour, `days_back` days ago through today."""
    totals = _local_totals(
        order_header, clock.zone, clock.n_days_ago(days_back), clock.today()
    )
    hourly = totals.withColumn("date_hour", time_trunc("hour", "local_time"))
    hour_spine = base_dates(order_header.sparkSession, clock, 24 * days_back, "hour")
    return (
        hour_spine.join(hourly, "date_hour", "left")
        .groupBy("date_hour")
        .agg(*_sales_totals())
    )


def period_sales(
    order_header: DataFrame, periods: Mapping[str, tuple[Column, Column]], timezone: str
) -> DataFrame:
    """Aggregate orders and sales for each named period, by local date. Periods may overlap."""
    ranges = F.array(
        *(
            F.struct(
                *aliased(
                    {"period_name": F.lit(name), "start_date": start, "end_date": end}
                )
            )
            for name, (start, end) in periods.items()
        )
    )
    min_date = F.array_min(ranges["start_date"])
    max_date = F.array_max(ranges["end_date"])
    matched_totals = (
        _local_totals(order_header, timezone, min_date, max_date)
        .select("*", F.inline(ranges))
        .where("date(local_time) BETWEEN start_date AND end_date")
    )
    period_spine = order_header.sparkSession.range(0, 1, 1, 1).select(F.inline(ranges))
    return (
        matched_totals.unionByName(period_spine, allowMissingColumns=True)
        .groupBy(
            *period_spine.columns,
            F.month("start_date").alias("month_number"),
            dates.month_name("start_date").alias("month_name"),
        )
        .agg(*_sales_totals())
    )


def fiscal_period_sales(
    order_header: DataFrame, truck: DataFrame, calendar: FiscalCalendar
) -> DataFrame:
    """Aggregate sales per country and fiscal period, using the latest version of each order.

    `sales_change` is relative to the immediately preceding period, and null if that had no sales.
    """
    latest_orders = latest_per_key(
        order_header, ["order_id"], ["loaded_at", "order_total", "order_ts", "truck_id"]
    )
    daily_totals = (
        latest_orders.where("order_ts IS NOT NULL")
        .groupBy("truck_id", dates.date_of("order_ts").alias("day"))
        .agg(F.count("*").alias("orders"), F.sum("order_total").alias("sales"))
        .join(truck.select("truck_id", "country"), "truck_id", "left")
    )
    period_totals = (
        with_fiscal_periods(daily_totals, "day", calendar)
        .groupBy("country", "fiscal_year_number", "fiscal_period_number")
        .agg(*_sales_totals())
    )
    period_index = F.expr("fiscal_year_number * 12 + fiscal_period_number")
    prev_period_window = (
        Window.partitionBy("country").orderBy(period_index).rangeBetween(-1, -1)
    )
    prev_sales = F.max("total_sales").over(prev_period_window)
    return period_totals.withColumn(
        "sales_change", safe_divide(named("total_sales") - prev_sales, prev_sales)
    )


def _sales_totals() -> list[Column]:
    return [
        or_zero("sum(orders)").alias("order_count"),
        or_zero("sum(sales)").cast(MONEY).alias("total_sales"),
    ]
