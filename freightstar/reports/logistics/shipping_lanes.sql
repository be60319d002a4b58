-- uses: admitted_shipments, dim_warehouse
WITH sites AS (
    SELECT warehouse_id,
           lower(regexp_replace(region, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')) AS typed,
           CASE WHEN typed IN ('na', 'north america') THEN 'North America'
                WHEN typed IN ('apac', 'asia pacific') THEN 'APAC' END AS site_region
    FROM dim_warehouse
)
SELECT warehouse_id, country, site_region <> region AS cross_region, count(*) AS shipment_count,
       avg(delivery_days) AS mean_days, 100 * sum(on_time_flag)::DOUBLE / count(*) AS on_time_pct
FROM admitted_shipments JOIN sites USING (warehouse_id)
GROUP BY ALL
