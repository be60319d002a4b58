-- uses: dim_supplier, dim_carrier, dim_date
WITH keyed (table_name, staged_rows, row_count) AS (
    SELECT 'dim_customer', count(DISTINCT customer_id), count(DISTINCT customer_id) FROM raw_customers
    UNION ALL SELECT 'dim_product', count(*), count(DISTINCT product_id) FROM raw_products
    UNION ALL SELECT 'dim_supplier', count(*), (SELECT count(*) FROM dim_supplier) FROM raw_suppliers
    UNION ALL SELECT 'dim_warehouse', count(*), count(DISTINCT warehouse_id) FROM raw_warehouses
    UNION ALL SELECT 'dim_carrier', count(*), (SELECT count(*) FROM dim_carrier) FROM raw_shipments
)
SELECT *, if(row_count > 0, 1, NULL)::BIGINT AS min_key, nullif(row_count, 0) AS max_key FROM keyed
UNION ALL
SELECT 'dim_date', NULL, count(*), min(date_key), max(date_key) FROM dim_date
