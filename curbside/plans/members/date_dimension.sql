WITH days AS (
    SELECT day::DATE AS d, (day - INTERVAL 1 YEAR)::DATE AS by_date, day::DATE - 364 AS by_weekday
    FROM (
        SELECT unnest(range(min(sign_up_date), DATE '2022-08-01', INTERVAL 1 DAY)) AS day
        FROM customer_loyalty
    )
)
SELECT d AS date_day, d - 1 AS prior_date_day, d + 1 AS next_date_day,
       by_date AS prior_year_date_day, by_weekday AS prior_year_over_year_date_day,
       dayofweek(d)::INT + 1 AS day_of_week, isodow(d)::INT AS day_of_week_iso,
       dayname(d) AS day_of_week_name, dayname(d)[:3] AS day_of_week_name_short,
       day(d)::INT AS day_of_month, dayofyear(d)::INT AS day_of_year,
       d - dayofweek(d)::INT AS week_start_date, week_start_date + 6 AS week_end_date,
       week_start_date - 364 AS prior_year_week_start_date,
       week_end_date - 364 AS prior_year_week_end_date, week(d)::INT AS week_of_year,
       d - day_of_week_iso + 1 AS iso_week_start_date, iso_week_start_date + 6 AS iso_week_end_date,
       iso_week_start_date - 364 AS prior_year_iso_week_start_date,
       iso_week_end_date - 364 AS prior_year_iso_week_end_date, week(d)::INT AS iso_week_of_year,
       strftime(d, '%G-W%V') AS iso_year_week, week(by_weekday)::INT AS prior_year_week_of_year,
       week(by_weekday)::INT AS prior_year_iso_week_of_year, month(d)::INT AS month_of_year,
       monthname(d) AS month_name, monthname(d)[:3] AS month_name_short,
       date_trunc('month', d)::DATE AS month_start_date, last_day(d) AS month_end_date,
       date_trunc('month', by_date)::DATE AS prior_year_month_start_date,
       last_day(by_date) AS prior_year_month_end_date, quarter(d)::INT AS quarter_of_year,
       date_trunc('quarter', d)::DATE AS quarter_start_date,
       last_day(quarter_start_date + INTERVAL 2 MONTH) AS quarter_end_date,
       year(d)::INT AS year_number, make_date(year(d), 1, 1) AS year_start_date,
       make_date(year(d), 12, 31) AS year_end_date
FROM days
