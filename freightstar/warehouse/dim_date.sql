WITH days AS (
    SELECT unnest(generate_series(DATE '2019-01-01', DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS d
)
SELECT strftime(d, '%Y%m%d')::INTEGER AS date_key, d AS full_date,
       day(d)::INTEGER AS day_number, dayname(d) AS day_name,
       dayofweek(d)::INTEGER + 1 AS day_of_week, dayofyear(d)::INTEGER AS day_of_year,
       (count(*) FILTER (dayofweek(d) = 0 OR dayofyear(d) = 1)
           OVER (PARTITION BY year(d) ORDER BY d))::INTEGER AS week_number,
       month(d)::INTEGER AS month_number, monthname(d) AS month_name,
       quarter(d)::INTEGER AS quarter_number, year(d)::INTEGER AS year,
       strftime(d, '%Y-%m') AS year_month, year(d) || '-Q' || quarter(d) AS year_quarter,
       (isodow(d) >= 6)::INTEGER AS is_weekend,
       (month(d - 1) <> month(d))::INTEGER AS is_month_start,
       (month(d + 1) <> month(d))::INTEGER AS is_month_end,
       (quarter(d - 1) <> quarter(d))::INTEGER AS is_quarter_start,
       (quarter(d + 1) <> quarter(d))::INTEGER AS is_quarter_end,
       (year(d - 1) <> year(d))::INTEGER AS is_year_start,
       (year(d + 1) <> year(d))::INTEGER AS is_year_end
FROM days
