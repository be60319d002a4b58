WITH days AS (
    SELECT 'raw_orders' AS table_name, 'order_date' AS column_name, order_date AS d FROM raw_orders
    UNION ALL SELECT 'raw_shipments', 'ship_date', ship_date FROM raw_shipments
    UNION ALL SELECT 'raw_shipments', 'delivery_date', delivery_date FROM raw_shipments
    UNION ALL SELECT 'raw_inventory', 'inventory_date', inventory_date::DATE FROM raw_inventory
), ids AS (
    SELECT 'raw_orders' AS table_name, 'customer_id' AS column_name, customer_id AS id
    FROM raw_orders ANTI JOIN raw_customers USING (customer_id)
    UNION ALL SELECT 'raw_orders', 'product_id', product_id
    FROM raw_orders ANTI JOIN raw_products USING (product_id)
    UNION ALL SELECT 'raw_shipments', 'order_id', order_id
    FROM raw_shipments ANTI JOIN raw_orders USING (order_id)
    UNION ALL SELECT 'raw_shipments', 'warehouse_id', warehouse_id
    FROM raw_shipments ANTI JOIN raw_warehouses USING (warehouse_id)
    UNION ALL SELECT 'raw_inventory', 'warehouse_id', warehouse_id
    FROM raw_inventory ANTI JOIN raw_warehouses USING (warehouse_id)
    UNION ALL SELECT 'raw_inventory', 'product_id', product_id
    FROM raw_inventory ANTI JOIN raw_products USING (product_id)
    UNION ALL SELECT 'raw_suppliers', 'product_id', product_id
    FROM raw_suppliers ANTI JOIN raw_products USING (product_id)
)
SELECT table_name, column_name, id::VARCHAR AS missing_value, count(*) AS row_count
FROM ids WHERE id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT table_name, column_name, d::VARCHAR, count(*)
FROM days WHERE year(d) NOT BETWEEN 2019 AND 2025 GROUP BY ALL
