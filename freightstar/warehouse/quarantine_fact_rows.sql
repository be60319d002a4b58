-- uses: admitted_orders, admitted_shipments
SELECT DISTINCT 'fact_orders' AS table_name, order_id AS record_id,
       CASE WHEN (customer_id IN (SELECT customer_id FROM raw_customers)) IS NOT TRUE THEN 'unknown_customer'
            WHEN (product_id IN (SELECT product_id FROM raw_products)) IS NOT TRUE THEN 'unknown_product'
            WHEN (year(order_date) BETWEEN 2019 AND 2025) IS NOT TRUE THEN 'bad_date'
            ELSE 'no_revenue' END AS reason
FROM raw_orders ANTI JOIN admitted_orders USING (order_id)
UNION ALL
SELECT DISTINCT 'fact_shipments', shipment_id,
       CASE WHEN (order_id IN (SELECT order_id FROM raw_orders)) IS NOT TRUE THEN 'unknown_order'
            WHEN order_id NOT IN (SELECT order_id FROM admitted_orders) THEN 'rejected_order'
            WHEN (warehouse_id IN (SELECT warehouse_id FROM raw_warehouses)) IS NOT TRUE
                THEN 'unknown_warehouse'
            WHEN carrier IS NULL THEN 'no_carrier'
            ELSE 'bad_date' END
FROM raw_shipments ANTI JOIN admitted_shipments USING (shipment_id)
