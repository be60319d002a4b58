SELECT carrier, warehouse_id, count(*) AS shipment_count,
       count(*) FILTER (delivery_date IS NULL) AS open_count,
       min(ship_date) FILTER (delivery_date IS NULL) AS oldest_open_date
FROM (
    SELECT * FROM raw_shipment_updates
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY updated_at DESC, update_id DESC) = 1
)
GROUP BY carrier, warehouse_id
