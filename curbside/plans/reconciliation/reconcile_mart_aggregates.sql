WITH source AS (
    SELECT menu_item_id, sum(quantity) AS quantity, sum(price) AS price FROM order_detail GROUP BY 1
), target AS (
    SELECT menu_item_id, sum(quantity) AS quantity, sum(price) AS price
    FROM order_detail
    JOIN order_header USING (order_id)
    JOIN truck USING (truck_id)
    JOIN menu USING (menu_item_id)
    JOIN franchise USING (franchise_id)
    JOIN pos_location USING (location_id)
    LEFT JOIN customer_loyalty USING (customer_id)
    GROUP BY 1
)
SELECT menu_item_id,
       coalesce(source.quantity, 0)::BIGINT AS source_quantity,
       coalesce(target.quantity, 0)::BIGINT AS target_quantity,
       abs(source_quantity - target_quantity) AS diff_quantity,
       (diff_quantity * 20 > abs(target_quantity))::INT AS fail_quantity,
       coalesce(source.price, 0) AS source_price,
       coalesce(target.price, 0) AS target_price,
       abs(source_price - target_price) AS diff_price,
       (diff_price * 20 > abs(target_price))::INT AS fail_price
FROM source LEFT JOIN target USING (menu_item_id)
WHERE fail_quantity + fail_price > 0
