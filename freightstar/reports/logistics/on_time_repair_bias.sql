-- uses: admitted_shipments
WITH counts AS (
    SELECT region,
           CASE WHEN raw_delivery IS NULL THEN 'delivery_filled'
                WHEN raw_delivery < ship_date THEN 'reordered'
                WHEN raw_ship IS NULL THEN 'ship_filled'
                ELSE 'observed' END AS date_source,
           count(*) AS shipment_count, sum(on_time_flag)::BIGINT AS on_time_count
    FROM admitted_shipments GROUP BY ALL
)
SELECT *, 100 * on_time_count::DOUBLE / shipment_count AS on_time_pct,
       100 * (sum(on_time_count) OVER whole)::DOUBLE / sum(shipment_count) OVER whole AS region_on_time_pct
FROM counts
WINDOW whole AS (PARTITION BY region)
