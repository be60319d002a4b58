SELECT * FROM (
    SELECT 'raw_customers' AS table_name, customer_id AS key_value, count(*) AS row_count,
           count(DISTINCT (segment, country, region)) AS version_count
    FROM raw_customers GROUP BY customer_id
    UNION ALL
    SELECT 'raw_products', product_id, count(*), count(DISTINCT t) FROM raw_products t GROUP BY product_id
    UNION ALL
    SELECT 'raw_suppliers', supplier_id, count(*), count(DISTINCT t) FROM raw_suppliers t GROUP BY supplier_id
    UNION ALL
    SELECT 'raw_warehouses', warehouse_id, count(*), count(DISTINCT t) FROM raw_warehouses t GROUP BY warehouse_id
    UNION ALL
    SELECT 'raw_orders', order_id, count(*), count(DISTINCT t) FROM raw_orders t GROUP BY order_id
    UNION ALL
    SELECT 'raw_shipments', shipment_id, count(*), count(DISTINCT t) FROM raw_shipments t GROUP BY shipment_id
)
WHERE row_count > 1
