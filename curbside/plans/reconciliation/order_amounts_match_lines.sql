SELECT order_id, header_amount, line_amount,
       abs(coalesce(header_amount, 0) - coalesce(line_amount, 0)) AS difference,
       difference::DOUBLE / nullif(header_amount, 0) AS difference_share,
       coalesce(header_amount > 0 AND difference * 20 > header_amount, false) AS exceeds_share
FROM (SELECT order_id, max(order_amount) AS header_amount FROM order_header GROUP BY 1)
FULL JOIN (SELECT order_id, sum(price) AS line_amount FROM order_detail GROUP BY 1) USING (order_id)
WHERE difference > 0.25
