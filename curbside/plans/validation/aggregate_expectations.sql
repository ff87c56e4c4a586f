WITH figures AS (
    SELECT truck_id, min(order_total)::DOUBLE AS min, max(order_total)::DOUBLE AS max,
           round((sum(order_total) * 1000000)::DOUBLE / count(order_total)) / 1000000 AS mean,
           sum(order_total)::DOUBLE AS sum, stddev_samp(order_total) AS stdev,
           quantile_cont(order_total::DOUBLE, 0.5) AS median,
           quantile_cont(order_total::DOUBLE, 0.95) AS quantile,
           count(DISTINCT order_total)::DOUBLE AS distinct_count,
           coalesce(distinct_count / nullif(count(order_total), 0), 1) AS unique_share
    FROM order_header
    GROUP BY truck_id
)
SELECT truck_id, check_name, round(figure, 6) AS observed,
       coalesce(
           CASE check_name
               WHEN 'min' THEN observed >= 0
               WHEN 'max' THEN observed <= 500
               WHEN 'mean' THEN observed BETWEEN 20 AND 45
               WHEN 'sum' THEN observed > 500
               WHEN 'stdev' THEN observed <= 40
               WHEN 'median' THEN observed BETWEEN 15 AND 35
               WHEN 'quantile' THEN observed <= 100
               WHEN 'distinct_count' THEN observed > 10
               WHEN 'unique_share' THEN observed BETWEEN 0.5 AND 1
           END,
           true
       ) AS passed
FROM figures UNPIVOT INCLUDE NULLS (figure FOR check_name IN (COLUMNS(* EXCLUDE (truck_id))))
