WITH entries AS (
    SELECT 'line_number' AS check_name, order_id, line_number AS current_value FROM order_detail
    UNION ALL
    SELECT 'transaction_id', NULL, transaction_id FROM customer_transactions
)
SELECT check_name, order_id,
       lag(current_value) OVER (PARTITION BY check_name, order_id ORDER BY current_value)
           AS previous_value,
       current_value
FROM entries
WHERE current_value IS NOT NULL
QUALIFY current_value != previous_value + 1
