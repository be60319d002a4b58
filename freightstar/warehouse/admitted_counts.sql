-- uses: dim_product
SELECT i.*, inventory_date::DATE AS count_date, greatest(stock_level, 0) AS stock_quantity,
       reorder_point AS reorder_level, p.category, p.base_price
FROM raw_inventory i
JOIN dim_product p ON i.product_id = p.product_id
WHERE i.warehouse_id IN (SELECT warehouse_id FROM raw_warehouses)
  AND stock_level IS NOT NULL
  AND year(inventory_date) BETWEEN 2019 AND 2025
