WITH current_orders AS (
    SELECT *, order_ts::DATE AS day FROM order_header
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id
        ORDER BY loaded_at DESC, order_total DESC NULLS LAST, order_ts DESC NULLS LAST,
                 truck_id DESC NULLS LAST
    )
), year_starts AS (
    SELECT year::INT AS fiscal_year_number,
           [make_date(year, 1, 29) + n::INT FOR n IN range(7)
            IF dayname(make_date(year, 1, 29) + n::INT) = 'Sunday'][1] AS first_day
    FROM (SELECT unnest(range(year(min(day)) - 1, year(max(day)) + 1)) AS year FROM current_orders)
), totals AS (
    SELECT country, fiscal_year_number,
           len([w FOR w IN [0, 4, 9, 13, 17, 22, 26, 30, 35, 39, 43, 48]
                IF w <= (day - first_day) // 7])::INT AS fiscal_period_number,
           count(*) AS order_count, coalesce(sum(order_total), 0) AS total_sales
    FROM (FROM current_orders WHERE day IS NOT NULL)
    ASOF JOIN year_starts ON day >= first_day
    LEFT JOIN truck USING (truck_id)
    GROUP BY ALL
)
SELECT now.*, (now.total_sales - earlier.total_sales)::DOUBLE / nullif(earlier.total_sales, 0)
           AS sales_change
FROM totals AS now
LEFT JOIN totals AS earlier
  ON earlier.country IS NOT DISTINCT FROM now.country
 AND earlier.fiscal_year_number * 12 + earlier.fiscal_period_number + 1
     = now.fiscal_year_number * 12 + now.fiscal_period_number
