SELECT order_id, truck_id, order_ts, order_total,
       quantile_cont(order_total::DOUBLE, 0.99) OVER (PARTITION BY truck_id) AS truck_limit
FROM order_header
QUALIFY order_total::DOUBLE > truck_limit + 1e-9
