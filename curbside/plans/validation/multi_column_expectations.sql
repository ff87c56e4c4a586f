SELECT 'price_at_least_unit' AS check_name, order_detail_id AS record_id
FROM order_detail WHERE price < unit_price
UNION ALL
SELECT 'single_price_equal', order_detail_id
FROM order_detail WHERE quantity = 1 AND price != unit_price
UNION ALL
SELECT 'shift_pair_in_set', order_id
FROM order_header
WHERE NOT (shift_start_time IN ('07:30:00', '08:00:00') AND shift_end_time = '15:00:00'
           OR shift_start_time = '15:00:00' AND shift_end_time IN ('23:00:00', '23:30:00'))
UNION ALL
SELECT 'shift_times_differ', order_id
FROM order_header
WHERE shift_start_time = shift_end_time OR (shift_start_time IS NULL) != (shift_end_time IS NULL)
UNION ALL
SELECT 'shift_sums_add_up', shift_id
FROM order_header
WHERE discount_id IS NULL
GROUP BY shift_id
HAVING sum(order_total) != sum(order_amount) + sum(
    CASE WHEN regexp_full_match(order_tax_amount, ' *[+-]?[0-9]+(\.[0-9]+)? *')
         THEN try_cast(order_tax_amount AS DECIMAL(38, 4)) END
)
