SELECT truck_id, order_ts::DATE AS order_date,
       count(*) FILTER (order_channel = 'counter') AS orders_counter,
       count(*) FILTER (order_channel = 'app') AS orders_app,
       count(*) FILTER (order_channel = 'kiosk') AS orders_kiosk,
       count(*) FILTER (order_channel = 'drone') AS orders_drone,
       sum(if(order_channel = 'counter', order_total, 0)) AS counter_sales,
       sum(if(order_channel = 'app', order_total, 0)) AS app_sales,
       count(DISTINCT customer_id) FILTER (order_channel = 'app') AS app_members,
       count(*) FILTER (order_total >= 50) AS total_from_50,
       count(*) FILTER (order_total >= 100) AS total_from_100
FROM order_header
GROUP BY ALL
