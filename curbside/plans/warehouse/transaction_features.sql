SELECT transaction_id, customer_id, terminal_id, tx_datetime, tx_datetime AS event_timestamp,
       TIMESTAMP '2022-08-01' AS ct_datetime, tx_amount, tx_time_seconds, tx_time_days, tx_fraud,
       tx_fraud_scenario,
       CASE WHEN isodow(tx_datetime) IN (6, 7) THEN 1 ELSE 0 END AS tx_during_weekend,
       CASE WHEN hour(tx_datetime) NOT BETWEEN 6 AND 20 THEN 1 ELSE 0 END AS tx_during_night
FROM customer_transactions
