WITH days AS (
    SELECT truck_id, order_ts::DATE AS order_date, sum(order_total) AS total_sales,
           ln(if(total_sales > 0, total_sales, 1)) AS level
    FROM order_header WHERE order_ts IS NOT NULL GROUP BY 1, 2
), changes AS (
    SELECT *, level - lag(level, 1, 0) OVER (PARTITION BY truck_id ORDER BY order_date) AS change
    FROM days
), trends AS (
    SELECT *, avg(change) OVER trend AS mean, stddev_samp(change) OVER trend AS spread
    FROM changes
    WINDOW trend AS (
        PARTITION BY truck_id ORDER BY order_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    )
    QUALIFY min(change) OVER trend < max(change) OVER trend
)
SELECT truck_id, order_date, total_sales, round(change, 6) AS log_change,
       round(mean, 6) AS rolling_average, round(spread, 6) AS rolling_stddev,
       round((change - mean) / spread, 6) AS sigma
FROM trends
WHERE order_date BETWEEN '2022-07-18' AND '2022-07-31' AND abs(sigma) > 3
