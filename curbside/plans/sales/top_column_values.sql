WITH scores AS (
    SELECT 'customer_id' AS column_name, customer_id AS column_value,
           count(*)::DECIMAL(38, 4) AS score, 100 AS wanted
    FROM order_header WHERE order_total > 0 GROUP BY customer_id
    UNION ALL
    SELECT 'menu_item_id', menu_item_id, sum(price), 20 FROM order_detail GROUP BY menu_item_id
)
SELECT column_name,
       row_number() OVER (
           PARTITION BY column_name ORDER BY score DESC NULLS LAST, column_value NULLS LAST
       )::INT AS value_rank,
       column_value, score
FROM scores
QUALIFY value_rank <= wanted
