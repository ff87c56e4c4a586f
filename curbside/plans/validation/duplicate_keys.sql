SELECT order_id, line_number, count(*) AS n_records,
       coalesce(order_id, line_number) IS NOT NULL AS fails_skipping_all_null,
       order_id IS NOT NULL AND line_number IS NOT NULL AS fails_skipping_any_null
FROM order_detail
GROUP BY order_id, line_number
HAVING count(*) > 1
