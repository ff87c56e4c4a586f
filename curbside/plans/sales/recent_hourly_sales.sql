SELECT date_hour, count(order_id) AS order_count, coalesce(sum(order_total), 0) AS total_sales
FROM range(DATE '2022-07-24', DATE '2022-08-01', INTERVAL 1 HOUR) AS hours (date_hour)
LEFT JOIN order_header
  ON date_trunc('hour', timezone('America/Los_Angeles', timezone('UTC', order_ts))) = date_hour
GROUP BY 1
