SELECT 'lines_numbered' AS check_name, order_id AS group_id, count(*) AS row_count,
       NULL::BIGINT AS distinct_count
FROM order_detail GROUP BY order_id
HAVING NOT (min(line_number) = 1 AND max(line_number) = count(*))
UNION ALL
SELECT 'distinct_items', order_id, count(*), count(DISTINCT menu_item_id)
FROM order_detail WHERE quantity > 0 GROUP BY order_id
HAVING count(DISTINCT menu_item_id) NOT BETWEEN 1 AND 6
UNION ALL
SELECT 'shift_on_one_day', shift_id, count(*), NULL
FROM order_header GROUP BY shift_id
HAVING min(order_ts)::DATE != max(order_ts)::DATE
UNION ALL
SELECT 'distinct_locations', shift_id, count(*), count(DISTINCT location_id)
FROM order_header GROUP BY shift_id
HAVING count(DISTINCT location_id) != 1
