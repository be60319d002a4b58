-- uses: admitted_shipments
SELECT CASE WHEN warehouse_id IS NULL THEN 'carrier' WHEN carrier_name IS NULL THEN 'warehouse' ELSE 'both' END
           AS grain,
       carrier_name, warehouse_id, count(*) AS shipment_count,
       count(*) FILTER (on_time_flag = 0) AS late_count,
       avg(delivery_days) AS mean_days, quantile_cont(delivery_days::DOUBLE, 0.9::DOUBLE) AS p90_days
FROM admitted_shipments
GROUP BY GROUPING SETS ((carrier_name), (warehouse_id), (carrier_name, warehouse_id))
