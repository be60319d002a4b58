-- uses: clean_customers, clean_suppliers, clean_orders, clean_shipments, clean_inventory
SELECT 'Customers' AS table_name, count(*) AS row_count,
       4 * count(*) - count(customer_id) - count(segment) - count(country) - count(region) AS null_count,
       count(*) - count(DISTINCT t) AS duplicate_rows
FROM clean_customers t
UNION ALL
SELECT 'Suppliers', count(*),
       4 * count(*) - count(supplier_id) - count(product_id) - count(country) - count(lead_time_days),
       count(*) - count(DISTINCT t)
FROM clean_suppliers t
UNION ALL
SELECT 'Orders', count(*),
       7 * count(*) - count(order_id) - count(order_date) - count(customer_id) - count(product_id)
           - count(quantity) - count(unit_price) - count(revenue),
       count(*) - count(DISTINCT t)
FROM clean_orders t
UNION ALL
SELECT 'Shipments', count(*),
       10 * count(*) - count(shipment_id) - count(order_id) - count(warehouse_id) - count(ship_date)
           - count(delivery_date) - count(carrier) - count(delivery_days) - count(customer_id)
           - count(region) - count(on_time_flag),
       count(*) - count(DISTINCT t)
FROM clean_shipments t
UNION ALL
SELECT 'Inventory', count(*),
       5 * count(*) - count(warehouse_id) - count(product_id) - count(stock_level)
           - count(reorder_point) - count(inventory_date),
       count(*) - count(DISTINCT t)
FROM clean_inventory t
