-- uses: dim_date, fact_orders, fact_shipments, fact_inventory
WITH entries AS (
    SELECT order_date_key AS date_key, revenue AS earned FROM fact_orders
    UNION ALL BY NAME SELECT ship_date_key AS date_key, on_time_flag FROM fact_shipments
    UNION ALL BY NAME SELECT delivery_date_key AS date_key, 1 AS delivered FROM fact_shipments
    UNION ALL BY NAME SELECT date_key, 1 AS counted FROM fact_inventory
)
SELECT year_month, count(earned) AS order_count, coalesce(sum(earned), 0) AS revenue,
       count(on_time_flag) AS shipment_count, coalesce(sum(on_time_flag), 0)::BIGINT AS on_time_count,
       count(delivered) AS delivered_count, count(counted) AS inventory_rows
FROM dim_date LEFT JOIN entries USING (date_key)
GROUP BY year_month
