WITH verdicts AS (
    SELECT order_id, loaded_at,
           order_total IS NOT NULL AS total_not_null,
           if(order_amount < 0, discount_id IS NULL, true) AS no_discount_on_refund,
           order_total > 0 AND order_total < 200 AS total_between,
           order_total - order_amount BETWEEN -10 AND 15 AS change_between,
           loaded_at >= order_ts AS loaded_after_sale,
           coalesce(order_channel, '') IN ('counter', 'app', 'web', 'kiosk', 'phone', 'courier')
               AS channel_in_set,
           discount_id NOT IN ('SAVE15', 'SAVE30') AS discount_not_in_set,
           trim(order_tax_amount, ' ') != '' AS tax_not_empty
    FROM order_header
)
SELECT check_name, order_id, loaded_at
FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE (order_id, loaded_at)) INTO NAME check_name VALUE holds)
WHERE NOT holds
