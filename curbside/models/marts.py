"""Point-of-sale data marts.

Sources are used as delivered, without deduplication, so duplicate keys cause join fan-out.
The data quality checks and reconciliations detect these duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.arithmetic import MONEY, or_zero, parse_money
from curbside.operators.joins import salted_join
from curbside.operators.skew import find_hot_keys_per_grouping, find_hot_keys

_MEMBER_DETAILS = (
    "first_name",
    "last_name",
    "e_mail",
    "phone_number",
    "children_count",
    "gender",
    "marital_status",
)
_MEMBER_IDENTITY = (
    "customer_id",
    "city",
    "country",
    "first_name",
    "last_name",
    "phone_number",
    "e_mail",
)
_TRUCK_DETAILS = ("primary_city", "region", "country", "franchise_flag", "franchise_id")
_ORDER_AMOUNTS = (
    "order_amount",
    "order_tax_amount",
    "order_discount_amount",
    "order_total",
)
_LINE_AMOUNTS = ("quantity", "unit_price", "price")


def join_known_locations(orders: DataFrame, locations: DataFrame) -> DataFrame:
    """Inner join orders to locations on `location_id`.

    Orders store the ID as a double, and a fractional value such as 1001.5 must not match.
    """
    join_condition = F.expr("_sold_at = location_id")
    joined = orders.withColumnRenamed("location_id", "_sold_at").join(
        locations, join_condition
    )
    return joined.drop("_sold_at")


def orders_mart(
    order_detail: DataFrame,
    order_header: DataFrame,
    truck: DataFrame,
    menu: DataFrame,
    franchise: DataFrame,
    pos_location: DataFrame,
    customer_loyalty: DataFrame,
) -> DataFrame:
    """Join each order line to its order, truck, menu item, franchisee, location and member.

    Members are joined at order grain, and the small dimensions only after the lines. This
    shuffles the lines once and keeps those dimensions' text columns out of the shuffle. Both
    large joins are salted to handle skew from anonymous orders, house accounts and catering orders.
    """
    hot_members, hot_orders = find_hot_keys_per_grouping(
        order_header, [["customer_id"], ["order_id"]]
    )
    headers = order_header.select(
        "order_id",
        "truck_id",
        "order_ts",
        "location_id",
        "customer_id",
        *_ORDER_AMOUNTS,
    )
    orders = salted_join(
        join_known_locations(headers, pos_location.select("location_id")),
        customer_loyalty.selectExpr(
            "customer_id", "customer_id AS member_id", *_MEMBER_DETAILS
        ),
        ["customer_id"],
        "left",
        hot_left=hot_members,
    )
    # Force a sort-merge join: compression can make either fact table look small enough to broadcast.
    lines = salted_join(
        order_detail.hint("merge"),
        orders,
        ["order_id"],
        hot_left=find_hot_keys(order_detail, ["order_id"]),
        hot_right=hot_orders,
    )
    franchisees = franchise.selectExpr(
        "franchise_id",
        "first_name AS franchisee_first_name",
        "last_name AS franchisee_last_name",
    )
    trucks = truck.select("truck_id", *_TRUCK_DETAILS)
    items = menu.select(
        "menu_item_id", "truck_brand_name", "menu_type", "menu_item_name"
    )
    return (
        lines.join(trucks, "truck_id")
        .join(franchisees, "franchise_id")
        .join(items, "menu_item_id")
        .select(
            "order_id",
            "truck_id",
            "order_ts",
            "order_detail_id",
            "line_number",
            "truck_brand_name",
            "menu_type",
            *_TRUCK_DETAILS,
            "franchisee_first_name",
            "franchisee_last_name",
            "location_id",
            F.expr("member_id AS customer_id"),
            *_MEMBER_DETAILS,
            "menu_item_id",
            "menu_item_name",
            *_LINE_AMOUNTS,
            *_ORDER_AMOUNTS,
        )
    )


def customer_loyalty_metrics(
    customer_loyalty: DataFrame, order_header: DataFrame
) -> DataFrame:
    """Compute total sales and visited locations for each member with at least one order.

    Both sides are aggregated before the join to avoid skew. Duplicate member rows multiply the
    member's sales, matching the result of joining before aggregating.
    """
    spending = (
        order_header.where("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.sum("order_total").alias("sales"),
            F.sort_array(F.collect_set("location_id")).alias(
                "visited_location_ids_array"
            ),
        )
    )
    members = customer_loyalty.groupBy(*_MEMBER_IDENTITY).agg(
        F.count("*").alias("listings")
    )
    return members.join(spending, "customer_id").selectExpr(
        *_MEMBER_IDENTITY,
        f"cast(sales * listings AS {MONEY}) AS total_sales",
        "visited_location_ids_array",
    )


def sales_metrics_by_location(
    pos_location: DataFrame, truck: DataFrame, order_header: DataFrame
) -> DataFrame:
    """Return each location's sales and its city's truck count, excluding cities with no trucks."""
    truck_counts = truck.groupBy(F.expr("primary_city AS city")).agg(
        F.count("*").alias("truck_count")
    )
    totals = {
        "total_sales": F.sum("order_total"),
        "total_amount": F.sum("order_amount"),
        "total_tax": F.sum(parse_money("order_tax_amount")),
    }
    sales = order_header.groupBy(F.expr("location_id AS sold_at")).agg(
        *(total.alias(name) for name, total in totals.items())
    )
    return (
        pos_location.join(truck_counts, "city")
        .join(sales, F.expr("sold_at = location_id"), "left")
        .select(
            "location_id",
            "location",
            "city",
            "truck_count",
            *(or_zero(name).alias(name) for name in totals),
            F.expr(
                "city || ' (Trucks: ' || truck_count || ')' AS location_description"
            ),
        )
    )


def orders_with_numeric_tax(order_header: DataFrame) -> DataFrame:
    """Parse `order_tax_amount` as a number. Any malformed non-null value fails the build."""
    raw_tax = F.col("order_tax_amount")
    parsed_tax = parse_money("order_tax_amount")
    error = F.raise_error(F.format_string("the tax '%s' is no number", raw_tax))
    validated_tax = F.when(raw_tax.isNotNull() & parsed_tax.isNull(), error).otherwise(
        parsed_tax
    )
    return order_header.withColumn("order_tax_amount", validated_tax)
