WITH dated AS (
    SELECT *, tx_datetime::DATE - (SELECT min(tx_datetime)::DATE FROM customer_transactions) AS day
    FROM customer_transactions
    WHERE terminal_id IS NOT NULL AND tx_datetime IS NOT NULL
)
SELECT terminal_id, tx_datetime AS event_timestamp,
       if(day > 0, count(tx_fraud) OVER d1, NULL) AS nb_tx_window_1,
       if(sum(tx_fraud) OVER d1 > 0 AND count(tx_fraud) OVER today > 0, avg(tx_fraud) OVER d1, 0)
           AS term_risk_1,
       if(day > 0, count(tx_fraud) OVER d7, NULL) AS nb_tx_window_7,
       if(sum(tx_fraud) OVER d7 > 0 AND count(tx_fraud) OVER today > 0, avg(tx_fraud) OVER d7, 0)
           AS term_risk_7,
       if(day > 0, count(tx_fraud) OVER d30, NULL) AS nb_tx_window_30,
       if(sum(tx_fraud) OVER d30 > 0 AND count(tx_fraud) OVER today > 0, avg(tx_fraud) OVER d30, 0)
           AS term_risk_30
FROM dated
WINDOW today AS (PARTITION BY terminal_id, day ORDER BY tx_datetime),
       d1 AS (PARTITION BY terminal_id ORDER BY day RANGE BETWEEN 8 PRECEDING AND 8 PRECEDING),
       d7 AS (PARTITION BY terminal_id ORDER BY day RANGE BETWEEN 14 PRECEDING AND 8 PRECEDING),
       d30 AS (PARTITION BY terminal_id ORDER BY day RANGE BETWEEN 37 PRECEDING AND 8 PRECEDING)
