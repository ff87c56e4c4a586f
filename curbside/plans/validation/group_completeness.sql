SELECT truck_id, count(*) AS row_count, count(*) >= 10 AS row_count_ok,
       count(customer_id) > 0 AS has_customer, count(DISTINCT order_channel) != 1 AS channel_varies,
       count(order_tax_amount) / count(*) AS tax_filled_share,
       count(order_tax_amount) * 10 >= count(*) * 9 AS tax_share_ok
FROM order_header
GROUP BY truck_id
HAVING NOT (row_count_ok AND has_customer AND channel_varies AND tax_share_ok)
