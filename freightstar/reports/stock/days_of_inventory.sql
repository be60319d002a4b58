-- uses: admitted_orders, stock_snapshots, dim_product
WITH quarters AS (
    SELECT DISTINCT year_quarter, date_trunc('quarter', order_date)::DATE AS opens,
           (opens + INTERVAL 3 MONTH)::DATE AS next_opens
    FROM admitted_orders
), shelves AS (
    SELECT category, year_quarter, warehouse_id, product_id,
           coalesce(avg(stock_quantity) FILTER (count_date >= opens), arg_max(stock_quantity, count_date))
               AS held
    FROM quarters JOIN stock_snapshots ON count_date < next_opens
    GROUP BY category, year_quarter, warehouse_id, product_id
), entries AS (
    SELECT category, unnest((SELECT list(year_quarter) FROM quarters)) AS year_quarter, 0 AS sold, 0 AS held
    FROM (SELECT DISTINCT category FROM dim_product)
    UNION ALL SELECT category, year_quarter, quantity, 0 FROM admitted_orders
    UNION ALL SELECT category, year_quarter, 0, held FROM shelves
)
SELECT category, year_quarter, sum(sold)::BIGINT AS units_sold, sum(held) AS avg_units_held,
       max(next_opens - opens) * sum(held) / nullif(sum(sold), 0) AS days_of_inventory
FROM entries JOIN quarters USING (year_quarter)
GROUP BY category, year_quarter
