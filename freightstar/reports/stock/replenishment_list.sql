-- uses: admitted_orders, stock_positions, dim_supplier
WITH held AS (
    SELECT product_id, sum(stock_quantity)::BIGINT AS stock_units,
           sum(coalesce(reorder_level, 0))::BIGINT AS reorder_units
    FROM stock_positions GROUP BY product_id
), recent AS (
    SELECT product_id, sum(quantity) AS sold
    FROM admitted_orders WHERE DATE '2024-12-31' - order_date BETWEEN 0 AND 89 GROUP BY product_id
), fastest AS (
    SELECT * FROM dim_supplier
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY lead_time_days NULLS LAST, supplier_id) = 1
)
SELECT product_id, stock_units, reorder_units, greatest(coalesce(sold, 0), 0)::BIGINT AS units_90d,
       supplier_id, lead_time_days,
       (units_90d::HUGEINT * coalesce(lead_time_days, 0) + if(lead_time_days > 0, 89, 0))::BIGINT // 90
           + reorder_units - stock_units AS buy_units
FROM held LEFT JOIN recent USING (product_id) LEFT JOIN fastest USING (product_id)
WHERE buy_units > 0
