WITH a AS (
    SELECT order_ts::DATE AS group_date, count(*) AS count_a,
           count(DISTINCT customer_id) AS customers_a
    FROM order_header GROUP BY 1
), b AS (
    SELECT loaded_at::DATE AS group_date, count(*) AS count_b,
           count(DISTINCT customer_id) AS customers_b
    FROM order_header GROUP BY 1
)
SELECT group_date, count_a, count_b, customers_a, customers_b,
       abs(count_a - count_b) AS diff_count,
       CASE WHEN count_a > count_b THEN count_a - count_b WHEN count_a = count_b THEN 1 ELSE 0 END
           AS row_count_delta,
       coalesce(count_a, 0) = coalesce(count_b, 0) AS count_matches,
       coalesce(customers_a, 0) = coalesce(customers_b, 0) AS distinct_matches
FROM a FULL JOIN b USING (group_date)
