-- Each order takes the lowest shipment id that reaches it through shared loads.
-- uses: admitted_shipments
WITH RECURSIVE aboard AS (
    SELECT order_id, min(order_id) OVER (PARTITION BY customer_id, warehouse_id, carrier_name, ship_date) AS hub
    FROM admitted_shipments
), links (near, far) AS (
    SELECT order_id, hub FROM aboard UNION SELECT hub, order_id FROM aboard
), lowest (order_id, group_id) USING KEY (order_id) AS (
    SELECT order_id, min(shipment_id) FROM admitted_shipments GROUP BY order_id
    UNION ALL
    SELECT far, min(changed.group_id)
    FROM lowest changed
    JOIN links ON near = changed.order_id
    JOIN recurring.lowest known ON known.order_id = far
    WHERE changed.group_id < known.group_id
    GROUP BY far
)
SELECT shipment_id, group_id, count(*) OVER whole AS group_shipments,
       count(DISTINCT order_id) OVER whole AS group_orders
FROM admitted_shipments JOIN lowest USING (order_id)
WINDOW whole AS (PARTITION BY group_id)
