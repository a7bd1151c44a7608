-- The days of the calendar, with their parts, labels and the periods they lie in.
SELECT
    d::DATE AS date_day, year(d)::INTEGER AS year, quarter(d)::INTEGER AS quarter,
    format('Q{}', quarter) AS quarter_name, format('{}-Q{}', year, quarter) AS year_quarter,
    month(d)::INTEGER AS month, strftime(d, '%b') AS month_name, month_name AS month_short,
    strftime(d, '%Y-%m') AS year_month, strftime(d, '%V')::INTEGER AS week_of_year,
    strftime(d, '%w')::INTEGER AS day_of_week, strftime(d, '%a') AS day_name, day(d)::INTEGER AS day_of_month,
    isodow(d) > 5 AS is_weekend, NOT is_weekend AS is_weekday,
    make_date(year, month, 1) AS first_day_of_month, last_day(d) AS last_day_of_month,
    make_date(year, 3 * quarter - 2, 1) AS first_day_of_quarter, make_date(year, 1, 1) AS first_day_of_year
FROM generate_series(DATE '2021-01-01', DATE '2025-12-31', INTERVAL 1 DAY) AS days (d)
