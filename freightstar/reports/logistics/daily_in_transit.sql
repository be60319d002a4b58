-- uses: admitted_shipments
SELECT warehouse_id, carrier_name, ship_date + days_out::INTEGER AS transit_date,
       count(*) AS in_transit_count, count(*) FILTER (days_out = 0) AS departed_count
FROM (SELECT *, unnest(range(delivery_days)) AS days_out FROM admitted_shipments)
GROUP BY ALL
