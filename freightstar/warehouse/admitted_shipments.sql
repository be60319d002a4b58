-- uses: repaired_shipments, admitted_orders
SELECT DISTINCT s.* RENAME (carrier AS carrier_name), o.product_id, o.category, o.country, o.quantity
FROM repaired_shipments s
JOIN admitted_orders o ON s.order_id = o.order_id
WHERE s.warehouse_id IN (SELECT warehouse_id FROM raw_warehouses)
  AND s.carrier IS NOT NULL
  AND year(ship_date) BETWEEN 2019 AND 2025
  AND year(delivery_date) BETWEEN 2019 AND 2025
