WITH dated AS (
    SELECT *, tx_datetime::DATE - DATE '1970-01-01' AS day, coalesce(tx_amount > 0, false)::INT
               AS paid
    FROM customer_transactions
    WHERE customer_id IS NOT NULL AND tx_datetime IS NOT NULL
)
SELECT customer_id, tx_datetime AS event_timestamp,
       (coalesce(sum(paid) OVER d1, 0) + count(*) OVER today)::BIGINT AS cust_cnt_tx_1,
       coalesce(sum(tx_amount) OVER d1, 0) + sum(tx_amount) OVER today AS cust_tot_amount_1,
       cust_tot_amount_1 / cust_cnt_tx_1 AS cust_avg_amount_1,
       (coalesce(sum(paid) OVER d7, 0) + count(*) OVER today)::BIGINT AS cust_cnt_tx_7,
       coalesce(sum(tx_amount) OVER d7, 0) + sum(tx_amount) OVER today AS cust_tot_amount_7,
       cust_tot_amount_7 / cust_cnt_tx_7 AS cust_avg_amount_7,
       (coalesce(sum(paid) OVER d30, 0) + count(*) OVER today)::BIGINT AS cust_cnt_tx_30,
       coalesce(sum(tx_amount) OVER d30, 0) + sum(tx_amount) OVER today AS cust_tot_amount_30,
       cust_tot_amount_30 / cust_cnt_tx_30 AS cust_avg_amount_30
FROM dated
WINDOW today AS (PARTITION BY customer_id, day ORDER BY tx_datetime),
       d1 AS (PARTITION BY customer_id ORDER BY day RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING),
       d7 AS (PARTITION BY customer_id ORDER BY day RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING),
       d30 AS (PARTITION BY customer_id ORDER BY day RANGE BETWEEN 30 PRECEDING AND 1 PRECEDING)
