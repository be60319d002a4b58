-- uses: stock_snapshots
WITH month_ends AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(count_date)), date_trunc('month', max(count_date)), INTERVAL 1 MONTH
    ))) AS month_end
    FROM stock_snapshots
), held AS (
    SELECT month_end, warehouse_id, product_id, category, base_price,
           arg_max(stock_quantity, count_date) AS units
    FROM month_ends JOIN stock_snapshots ON count_date <= month_end
    GROUP BY ALL
)
SELECT strftime(month_end, '%Y-%m') AS year_month, warehouse_id, category,
       count(*) AS position_count, sum(units)::BIGINT AS stock_units,
       sum(units * coalesce(base_price, 0)::DECIMAL(28, 2)) AS stock_value
FROM held
GROUP BY ALL
