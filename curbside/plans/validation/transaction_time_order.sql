SELECT transaction_id, terminal_id, tx_datetime,
       lag(tx_datetime) OVER (PARTITION BY terminal_id ORDER BY transaction_id)
           AS previous_datetime,
       tx_datetime = previous_datetime AS is_tie
FROM (SELECT DISTINCT * FROM customer_transactions)
QUALIFY tx_datetime <= previous_datetime
