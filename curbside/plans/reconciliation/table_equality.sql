WITH loads AS (
    SELECT order_id, truck_id, customer_id, order_channel, order_ts,
           round(order_total, 1)::DECIMAL(38, 4) AS order_total, loaded_at
    FROM order_header
), a AS (
    SELECT * EXCLUDE (loaded_at) FROM loads
    QUALIFY loaded_at = min(loaded_at) OVER (PARTITION BY order_id)
), b AS (
    SELECT * EXCLUDE (loaded_at) FROM loads
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY order_id)
)
SELECT 'a_minus_b' AS which_diff, * FROM (FROM a EXCEPT FROM b)
UNION ALL
SELECT 'b_minus_a', * FROM (FROM b EXCEPT FROM a)
