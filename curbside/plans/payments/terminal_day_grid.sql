WITH span AS (
    SELECT generate_series(min(tx_datetime)::DATE, max(tx_datetime)::DATE, INTERVAL 1 DAY)
    FROM customer_transactions
), grid AS (
    SELECT terminal_id, unnest(days)::DATE AS tx_date, generate_subscripts(days, 1)::INT
               AS day_number
    FROM (SELECT DISTINCT terminal_id, (FROM span) AS days FROM customer_transactions)
    WHERE terminal_id IS NOT NULL
)
SELECT grid.*, count(transaction_id) AS tx_count, count(tx_fraud) AS labelled_count,
       coalesce(sum(tx_fraud), 0)::BIGINT AS fraud_count, coalesce(sum(tx_amount), 0)
           AS total_amount
FROM grid LEFT JOIN customer_transactions AS tx
  ON tx.terminal_id = grid.terminal_id AND tx_datetime::DATE = tx_date
GROUP BY ALL
