-- uses: clean_customers, filled_suppliers, priced_orders, repaired_shipments
SELECT 'customer_repeat' AS rule_name, count(*) AS rows_checked,
       count(*) - count(DISTINCT customer_id) AS rows_changed
FROM raw_customers
UNION ALL
SELECT 'customer_region', count(*), count(*) FILTER (is_first AND r.region IS DISTINCT FROM c.region)
FROM (SELECT *, line_no = min(line_no) OVER (PARTITION BY customer_id) AS is_first FROM raw_customers) r
JOIN clean_customers c USING (customer_id)
UNION ALL
SELECT 'lead_time', count(*), count(lead_time_days) FILTER (lead_time_missing) FROM filled_suppliers
UNION ALL
SELECT 'unit_price', count(*), count(unit_price) - count(raw_price) FROM priced_orders
UNION ALL
SELECT 'ship_date', count(*), count(ship_date) - count(raw_ship) FROM repaired_shipments
UNION ALL
SELECT 'delivery_date', count(*), count(delivery_date) - count(raw_delivery) FROM repaired_shipments
UNION ALL
SELECT 'date_order', count(*), count(*) FILTER (raw_delivery < ship_date) FROM repaired_shipments
UNION ALL
SELECT 'negative_stock', count(*), count(*) FILTER (stock_level < 0) FROM raw_inventory
