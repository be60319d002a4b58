-- uses: admitted_shipments
SELECT region, strftime(ship_date, '%Y-%m') AS year_month, count(*) AS shipment_count,
       sum(on_time_flag)::BIGINT AS on_time_count, 100 * sum(on_time_flag)::DOUBLE / count(*) AS on_time_pct
FROM admitted_shipments
GROUP BY ALL
