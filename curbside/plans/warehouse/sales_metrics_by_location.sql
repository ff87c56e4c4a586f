WITH taxed AS (
    SELECT *,
           CASE WHEN regexp_full_match(order_tax_amount, ' *[+-]?[0-9]+(\.[0-9]+)? *')
                THEN try_cast(order_tax_amount AS DECIMAL(38, 4)) END AS tax
    FROM order_header
), places AS (
    SELECT location_id, location, city,
           (SELECT count(*) FROM truck WHERE primary_city = city) AS truck_count
    FROM pos_location
)
SELECT places.*,
       coalesce(sum(order_total), 0) AS total_sales,
       coalesce(sum(order_amount), 0) AS total_amount,
       coalesce(sum(tax), 0) AS total_tax,
       city || ' (Trucks: ' || truck_count || ')' AS location_description
FROM places LEFT JOIN taxed ON taxed.location_id = places.location_id
WHERE truck_count > 0
GROUP BY ALL
