SELECT order_id, truck_id, customer_id, order_ts, discount_id, order_total, loaded_at
FROM order_header
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY loaded_at DESC, order_total DESC NULLS LAST, discount_id DESC NULLS LAST,
             order_ts DESC NULLS LAST, truck_id DESC NULLS LAST, customer_id DESC NULLS LAST
)
