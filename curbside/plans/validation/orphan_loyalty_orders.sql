SELECT order_id, customer_id, order_ts, order_total
FROM order_header
WHERE order_total > 0
  AND customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM customer_loyalty WHERE sign_up_date IS NOT NULL)
