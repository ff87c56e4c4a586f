WITH dated AS (
    SELECT DISTINCT *, coalesce(tx_amount > 0, false)::INT AS paid,
           tx_datetime::DATE - (SELECT min(tx_datetime)::DATE FROM customer_transactions) AS day
    FROM customer_transactions
    WHERE tx_datetime IS NOT NULL
), spending AS (
    SELECT transaction_id,
           (coalesce(sum(paid) OVER d1, 0) + count(*) OVER today)::BIGINT AS cust_cnt_tx_1,
           (coalesce(sum(tx_amount) OVER d1, 0) + sum(tx_amount) OVER today) / cust_cnt_tx_1
               AS cust_avg_amount_1,
           (coalesce(sum(paid) OVER d7, 0) + count(*) OVER today)::BIGINT AS cust_cnt_tx_7,
           (coalesce(sum(tx_amount) OVER d7, 0) + sum(tx_amount) OVER today) / cust_cnt_tx_7
               AS cust_avg_amount_7,
           (coalesce(sum(paid) OVER d30, 0) + count(*) OVER today)::BIGINT AS cust_cnt_tx_30,
           (coalesce(sum(tx_amount) OVER d30, 0) + sum(tx_amount) OVER today) / cust_cnt_tx_30
               AS cust_avg_amount_30
    FROM dated
    WHERE customer_id IS NOT NULL
    WINDOW today AS (PARTITION BY customer_id, day ORDER BY tx_datetime),
           d1 AS (PARTITION BY customer_id ORDER BY day RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING),
           d7 AS (PARTITION BY customer_id ORDER BY day RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING),
           d30 AS (PARTITION BY customer_id ORDER BY day RANGE BETWEEN 30 PRECEDING AND 1 PRECEDING)
), risk AS (
    SELECT transaction_id, count(tx_fraud) OVER today > 0 AS has_label,
           if(day > 0, count(tx_fraud) OVER d1, NULL) AS nb_tx_window_1,
           if(sum(tx_fraud) OVER d1 > 0 AND has_label, avg(tx_fraud) OVER d1, 0) AS term_risk_1,
           if(day > 0, count(tx_fraud) OVER d7, NULL) AS nb_tx_window_7,
           if(sum(tx_fraud) OVER d7 > 0 AND has_label, avg(tx_fraud) OVER d7, 0) AS term_risk_7,
           if(day > 0, count(tx_fraud) OVER d30, NULL) AS nb_tx_window_30,
           if(sum(tx_fraud) OVER d30 > 0 AND has_label, avg(tx_fraud) OVER d30, 0) AS term_risk_30
    FROM dated
    WHERE terminal_id IS NOT NULL
    WINDOW today AS (PARTITION BY terminal_id, day ORDER BY tx_datetime),
           d1 AS (PARTITION BY terminal_id ORDER BY day RANGE BETWEEN 8 PRECEDING AND 8 PRECEDING),
           d7 AS (PARTITION BY terminal_id ORDER BY day RANGE BETWEEN 14 PRECEDING AND 8 PRECEDING),
           d30 AS (PARTITION BY terminal_id ORDER BY day RANGE BETWEEN 37 PRECEDING AND 8 PRECEDING)
)
SELECT transaction_id, tx_datetime AS event_timestamp, tx_amount,
       (isodow(tx_datetime) IN (6, 7))::INT AS tx_during_weekend,
       (hour(tx_datetime) NOT BETWEEN 6 AND 20)::INT AS tx_during_night,
       spending.* EXCLUDE (transaction_id), risk.* EXCLUDE (transaction_id, has_label), tx_fraud
FROM dated LEFT JOIN spending USING (transaction_id) LEFT JOIN risk USING (transaction_id)
