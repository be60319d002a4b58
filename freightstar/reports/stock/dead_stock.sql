-- uses: stock_positions, clean_shipments
WITH shipped AS (
    SELECT warehouse_id, product_id, max(ship_date) AS last_ship_date
    FROM clean_shipments JOIN raw_orders USING (order_id)
    WHERE year(ship_date) < 2025 GROUP BY ALL
), counted AS (
    SELECT warehouse_id, product_id, min(count_date) AS first_counted FROM admitted_counts GROUP BY ALL
)
SELECT warehouse_id, product_id, stock_quantity,
       stock_quantity * base_price::DECIMAL(28, 2) AS stock_value, last_ship_date,
       (DATE '2024-12-31' - greatest(last_ship_date, first_counted))::INTEGER AS idle_days
FROM stock_positions JOIN counted USING (warehouse_id, product_id)
LEFT JOIN shipped USING (warehouse_id, product_id)
WHERE stock_quantity > 0 AND idle_days >= 180
