SELECT truck_id, order_ts::DATE AS order_date, sum(order_total) AS total_sales,
       avg(total_sales) OVER () AS sales_average, stddev_samp(total_sales) OVER () AS sales_stddev,
       round((total_sales - sales_average) / nullif(sales_stddev, 0), 6) AS sigma
FROM order_header
GROUP BY 1, 2
QUALIFY abs(sigma) > 3
