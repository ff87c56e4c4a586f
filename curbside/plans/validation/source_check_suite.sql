WITH row_checks AS (
    UNPIVOT (
        SELECT 'franchise' AS table_name,
               count(*) - count(COLUMNS('^(franchise_id|first_name|last_name|e_mail)$'))
                   AS "\1 not_null"
        FROM franchise
        UNION ALL BY NAME
        SELECT 'pos_location' AS table_name,
               count(*) - count(COLUMNS('^(location_id|location|city|iso_country_code|country)$'))
                   AS "\1 not_null"
        FROM pos_location
        UNION ALL BY NAME
        SELECT 'menu' AS table_name,
               count(*) - count(COLUMNS('^(menu_id|menu_type_id|menu_item_id|menu_item_name)$'))
                   AS "\1 not_null",
               count(if(COLUMNS('^(cost_of_goods_usd|sale_price_usd)$') <= 0, 1, NULL))
                   AS "\1 is_positive_amount"
        FROM menu
        UNION ALL BY NAME
        SELECT 'order_detail' AS table_name,
               count(*)
                   - count(COLUMNS('^(order_detail_id|order_id|menu_item_id|line_number|quantity)$'))
                   AS "\1 not_null",
               count(if(COLUMNS('^(quantity|unit_price|price)$') <= 0, 1, NULL))
                   AS "\1 is_positive_amount"
        FROM order_detail
        UNION ALL BY NAME
        SELECT 'order_header' AS table_name,
               count(*)
                   - count(COLUMNS('^(truck_id|location_id|order_(id|ts|currency|amount|total))$'))
                   AS "\1 not_null",
               count(if(COLUMNS('^(order_amount|order_total)$') <= 0, 1, NULL))
                   AS "\1 is_positive_amount",
               count(*) FILTER (order_amount NOT BETWEEN 0 AND 10) AS "order_amount accepted_range",
               count(*) FILTER (order_ts > '2022-08-01') AS "order_ts expression_is_true"
        FROM order_header
        UNION ALL BY NAME
        SELECT 'truck' AS table_name,
               count(*) - count(
                   COLUMNS('^(truck_id|menu_type_id|primary_city|country|year|truck_opening_date)$')
               ) AS "\1 not_null"
        FROM truck
    ) ON COLUMNS(* EXCLUDE (table_name)) INTO NAME label VALUE failures
), keys AS (
    SELECT 'pos_location' AS table_name, 'location_id unique' AS label,
           list(location_id::VARCHAR) AS held
    FROM pos_location
    UNION ALL SELECT 'pos_location', 'placekey unique', list(placekey) FROM pos_location
    UNION ALL SELECT 'menu', 'menu_id unique', list(menu_id::VARCHAR) FROM menu
    UNION ALL SELECT 'truck', 'truck_id unique', list(truck_id::VARCHAR) FROM truck
), repeats AS (
    SELECT table_name, label,
           coalesce(list_filter(map_values(list_histogram(held)), lambda n: n > 1), []) AS sizes
    FROM keys
), orphans AS (
    SELECT 'order_detail', 'order_id relationships', count(order_id)
    FROM order_detail ANTI JOIN order_header USING (order_id)
    UNION ALL
    SELECT 'order_header', 'truck_id relationships', count(truck_id)
    FROM order_header ANTI JOIN truck USING (truck_id)
    UNION ALL
    SELECT 'order_header', 'location_id relationships', count(location_id)
    FROM order_header ANTI JOIN pos_location USING (location_id)
    UNION ALL
    SELECT 'truck', 'franchise_id relationships', count(franchise_id)
    FROM truck ANTI JOIN franchise USING (franchise_id)
), results AS (
    SELECT *, failures AS failed_rows FROM (FROM row_checks UNION ALL FROM orphans)
    UNION ALL
    SELECT table_name, label, len(sizes), coalesce(list_sum(sizes), 0) FROM repeats
)
SELECT table_name, split_part(label, ' ', 1) AS column_name, split_part(label, ' ', 2)
           AS check_name,
       failures, failed_rows::BIGINT AS failed_row_count, if(failures = 0, 'pass', 'fail') AS status
FROM results
