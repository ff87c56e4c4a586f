WITH current_orders AS (
    SELECT * FROM order_header
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id
        ORDER BY loaded_at DESC, order_total DESC NULLS LAST, order_ts DESC NULLS LAST,
                 location_id DESC NULLS LAST
    )
)
SELECT order_ts::DATE AS order_date, place.location_id, count(*) AS order_count,
       coalesce(sum(order_total), 0) AS total_sales, max(loaded_at) AS last_loaded_at
FROM current_orders JOIN pos_location AS place ON place.location_id = current_orders.location_id
WHERE order_ts IS NOT NULL
GROUP BY ALL
