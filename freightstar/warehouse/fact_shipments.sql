-- uses: admitted_shipments
SELECT shipment_id,
       strftime(ship_date, '%Y%m%d')::INTEGER AS ship_date_key,
       strftime(delivery_date, '%Y%m%d')::INTEGER AS delivery_date_key,
       order_id, warehouse_id, carrier_name, delivery_days, on_time_flag
FROM admitted_shipments
