-- uses: clean_shipments
SELECT DISTINCT shipment_id, order_id, ship_date, delivery_date, delivery_days, region, on_time_flag
FROM clean_shipments SEMI JOIN raw_orders USING (order_id)
