WITH year_ends AS (
    SELECT year::INT AS fiscal_year_number,
           [make_date(year + 1, 1, 28) + n::INT FOR n IN range(7)
            IF dayname(make_date(year + 1, 1, 28) + n::INT) = 'Saturday'][1] AS last_day
    FROM (
        SELECT unnest(range(year(min(sign_up_date)) - 1, year(max(sign_up_date)) + 1)) AS year
        FROM customer_loyalty
    )
), years AS (
    SELECT *, lag(last_day) OVER (ORDER BY last_day) + 1 AS first_day FROM year_ends
), days AS (
    SELECT *, unnest(range(last_day - first_day + 1))::INT AS n FROM years
), first_weeks AS (
    SELECT [1, 5, 10, 14, 18, 23, 27, 31, 36, 40, 44, 49] AS of_periods
)
SELECT first_day + n AS date_day, fiscal_year_number, first_day AS fiscal_year_start_date,
       last_day AS fiscal_year_end_date, first_day + n - n % 7 AS week_start_date,
       week_start_date + 6 AS week_end_date, week AS fiscal_week_of_year,
       week - started[-1] + 1 AS fiscal_week_of_period, len(started)::INT AS fiscal_period_number,
       (fiscal_period_number + 2) // 3 AS fiscal_quarter_number,
       (fiscal_period_number - 1) % 3 + 1 AS fiscal_period_of_quarter
FROM (
    SELECT *, n // 7 + 1 AS week, [w FOR w IN of_periods IF w <= n // 7 + 1] AS started
    FROM (SELECT *, (FROM first_weeks) AS of_periods FROM days)
)
