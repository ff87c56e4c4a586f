SELECT truck_id, count(order_total) AS value_count,
       quantile_cont(order_total::DOUBLE, 0.25) AS p25,
       quantile_cont(order_total::DOUBLE, 0.5) AS median,
       quantile_cont(order_total::DOUBLE, 0.75) AS p75,
       quantile_cont(order_total::DOUBLE, 0.99) AS p99,
       (SELECT quantile_cont(order_total::DOUBLE, 0.5) FROM order_header) AS overall_median
FROM order_header
GROUP BY truck_id
