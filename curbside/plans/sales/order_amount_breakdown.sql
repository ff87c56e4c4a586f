SELECT order_id, order_total,
       CASE WHEN regexp_full_match(order_tax_amount, ' *[+-]?[0-9]+(\.[0-9]+)? *')
            THEN try_cast(order_tax_amount AS DECIMAL(38, 4)) END AS tax,
       CASE WHEN regexp_full_match(order_discount_amount, ' *[+-]?[0-9]+(\.[0-9]+)? *')
            THEN try_cast(order_discount_amount AS DECIMAL(38, 4)) END AS discount,
       coalesce(order_amount, 0) + coalesce(tax, 0) AS gross,
       gross - coalesce(discount, 0) - coalesce(order_total, 0) AS unexplained,
       (
           (
               sign(tax) * sign(order_amount)
               * ((abs(tax) * 200000 + abs(order_amount)) * 10000)::HUGEINT
               // nullif((abs(order_amount) * 20000)::HUGEINT, 0)
           )::DECIMAL(30, 0) * 0.001
       )::DECIMAL(38, 3) AS tax_percent,
       discount::DOUBLE / nullif(order_amount, 0) AS discount_share,
       if(discount + order_amount IS NULL, NULL, least(discount, order_amount)) AS capped_discount,
       ln(if(order_total > 0, order_total, NULL)) AS log_total,
       CASE WHEN order_total < 0 THEN 0 WHEN order_total >= 100 THEN 11
            ELSE floor(order_total)::INT // 10 + 1 END AS total_bucket
FROM order_header
