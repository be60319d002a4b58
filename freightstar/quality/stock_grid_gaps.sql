WITH shelves AS (
    SELECT unnest((SELECT list(DISTINCT warehouse_id) FROM raw_warehouses)) AS warehouse_id, product_id
    FROM (SELECT DISTINCT product_id FROM raw_products)
), shipped AS (
    SELECT warehouse_id, product_id, count(DISTINCT shipment_id) AS parcels
    FROM raw_shipments JOIN raw_orders USING (order_id)
    GROUP BY ALL
)
SELECT warehouse_id, product_id, coalesce(parcels, 0) AS shipment_count
FROM (SELECT * FROM shelves ANTI JOIN raw_inventory USING (warehouse_id, product_id))
LEFT JOIN shipped USING (warehouse_id, product_id)
