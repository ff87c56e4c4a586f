SELECT if(grouping(truck_id) = 1, 'table', 'truck') AS check_scope, truck_id,
       max(order_ts) AS most_recent, max(order_ts) FILTER (order_ts <= '2022-08-01')
           AS latest_valid,
       coalesce(most_recent < '2022-07-29', false) AS fails_recency,
       coalesce(latest_valid < '2022-07-29', grouping(truck_id) = 1) AS fails_recent_data
FROM order_header
GROUP BY ROLLUP (truck_id)
