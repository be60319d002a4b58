-- uses: fact_orders, fact_shipments, fact_inventory, admitted_counts
SELECT 'fact_orders' AS table_name, count(*) AS staged_rows,
       count(*) - count(DISTINCT order_id) AS repeated_rows,
       count(DISTINCT order_id) - (SELECT count(*) FROM fact_orders) AS rejected_rows,
       (SELECT count(*) FROM fact_orders) AS loaded_rows,
       (SELECT coalesce(sum(revenue), 0) FROM fact_orders) AS control_total
FROM raw_orders
UNION ALL
SELECT 'fact_shipments', count(*), count(*) - count(DISTINCT shipment_id),
       count(DISTINCT shipment_id) - (SELECT count(*) FROM fact_shipments),
       (SELECT count(*) FROM fact_shipments),
       (SELECT coalesce(sum(delivery_days), 0)::DECIMAL(38, 2) FROM fact_shipments)
FROM raw_shipments
UNION ALL
SELECT 'fact_inventory', count(*), 0,
       count(*) - (SELECT count(*) FROM admitted_counts SEMI JOIN raw_suppliers USING (product_id)),
       (SELECT count(*) FROM fact_inventory),
       (SELECT coalesce(sum(stock_quantity), 0)::DECIMAL(38, 2) FROM fact_inventory)
FROM raw_inventory
