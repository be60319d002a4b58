WITH limits (table_name, column_name, max_allowed) AS (
    VALUES ('raw_customers', 'segment', 50), ('raw_customers', 'country', 50),
           ('raw_customers', 'region', 50), ('raw_products', 'category', 50),
           ('raw_suppliers', 'country', 50), ('raw_warehouses', 'warehouse_name', 100),
           ('raw_warehouses', 'region', 50), ('raw_shipments', 'carrier', 50)
), texts (table_name, column_name, id, typed) AS (
    SELECT 'raw_customers', 'segment', customer_id, segment FROM raw_customers
    UNION ALL SELECT 'raw_customers', 'country', customer_id, country FROM raw_customers
    UNION ALL SELECT 'raw_customers', 'region', customer_id, region FROM raw_customers
    UNION ALL SELECT 'raw_products', 'category', product_id, category FROM raw_products
    UNION ALL SELECT 'raw_suppliers', 'country', supplier_id, country FROM raw_suppliers
    UNION ALL SELECT 'raw_warehouses', 'warehouse_name', warehouse_id, warehouse_name FROM raw_warehouses
    UNION ALL SELECT 'raw_warehouses', 'region', warehouse_id, region FROM raw_warehouses
    UNION ALL SELECT 'raw_shipments', 'carrier', shipment_id, carrier FROM raw_shipments
)
SELECT table_name, column_name, max_allowed, count(typed) AS value_count,
       count(*) FILTER (length(typed) > max_allowed) AS too_long_count,
       max(length(typed))::INTEGER AS max_length,
       min(id) FILTER (length(typed) > max_allowed) AS example_id
FROM limits LEFT JOIN texts USING (table_name, column_name)
GROUP BY table_name, column_name, max_allowed
