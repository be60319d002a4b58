-- uses: clean_suppliers, clean_orders, clean_shipments, clean_inventory
WITH present AS (
    SELECT 'Suppliers' AS table_name, count(*) AS row_count, count(product_id) AS product_id
    FROM clean_suppliers
    UNION ALL BY NAME
    SELECT 'Orders' AS table_name, count(*) AS row_count, count(COLUMNS(* EXCLUDE (order_id)))
    FROM clean_orders
    UNION ALL BY NAME
    SELECT 'Shipments' AS table_name, count(*) AS row_count,
           count(COLUMNS(['order_id', 'warehouse_id', 'ship_date', 'delivery_date', 'carrier']))
    FROM clean_shipments
    UNION ALL BY NAME
    SELECT 'Inventory' AS table_name, count(*) AS row_count, count(COLUMNS(* EXCLUDE (reorder_point)))
    FROM clean_inventory
)
SELECT table_name, column_name, row_count, row_count - filled AS null_count, filled = row_count AS passed
FROM present
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
