-- uses: admitted_orders, admitted_shipments
SELECT order_id, revenue, count(shipment_id) AS shipment_count,
       count(DISTINCT warehouse_id) AS warehouse_count,
       min(ship_date) AS first_ship_date, max(delivery_date) AS last_delivery_date,
       (first_ship_date - order_date)::INTEGER AS days_to_ship,
       (last_delivery_date - order_date)::INTEGER AS cycle_days,
       CASE WHEN shipment_count = 0 THEN 'unshipped'
            WHEN sum(on_time_flag) = shipment_count THEN 'on_time'
            ELSE 'late' END AS status
FROM admitted_orders LEFT JOIN admitted_shipments USING (order_id)
GROUP BY order_id, revenue, order_date
