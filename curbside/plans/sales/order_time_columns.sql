SELECT order_id, order_ts, timezone('America/Los_Angeles', timezone('UTC', order_ts)) AS local_ts,
       epoch(date_trunc('second', order_ts))::BIGINT AS epoch_seconds,
       date_trunc('second', order_ts) AS from_epoch,
       (order_ts + INTERVAL 12 HOUR)::DATE::TIMESTAMP AS nearest_midnight,
       strftime(order_ts, '%Y-%m-%d %H:00') AS hour_label,
       order_ts + INTERVAL 1 MONTH AS month_later,
       DATE '2022-08-01' - order_ts::DATE AS days_since,
       (DATE '2022-08-01' - date_trunc('week', order_ts)::DATE) // 7 AS weeks_since,
       date_diff('month', order_ts, TIMESTAMP '2022-08-01') AS months_since,
       date_diff('hour', order_ts, loaded_at) AS load_hours
FROM order_header
