WITH periods (period_name, start_date, end_date) AS (
    VALUES ('today', DATE '2022-07-31', DATE '2022-07-31'),
           ('yesterday', '2022-07-30', '2022-07-30'),
           ('tomorrow', '2022-08-01', '2022-08-01'),
           ('7_days_ago', '2022-07-24', '2022-07-24'),
           ('this_week', '2022-07-25', '2022-07-31'),
           ('last_week', '2022-07-18', '2022-07-24'),
           ('next_week', '2022-08-01', '2022-08-07'),
           ('4_weeks_ago', '2022-06-27', '2022-07-03'),
           ('this_month', '2022-07-01', '2022-07-31'),
           ('last_month', '2022-06-01', '2022-06-30'),
           ('next_month', '2022-08-01', '2022-08-31'),
           ('3_months_ago', '2022-04-01', '2022-04-30')
), sales AS (
    SELECT timezone('America/Los_Angeles', timezone('UTC', order_ts))::DATE AS day, order_total
    FROM order_header
)
SELECT periods.*, month(start_date)::INT AS month_number, strftime(start_date, '%b') AS month_name,
       count(day) AS order_count, coalesce(sum(order_total), 0) AS total_sales
FROM periods LEFT JOIN sales ON day BETWEEN start_date AND end_date
GROUP BY ALL
