-- uses: clean_customers
WITH linked AS (
    SELECT s.* RENAME (ship_date AS raw_ship, delivery_date AS raw_delivery),
           o.customer_id, c.region, coalesce(s.ship_date, o.order_date + 2) AS shipped
    FROM raw_shipments s
    LEFT JOIN (SELECT DISTINCT * FROM raw_orders) o ON s.order_id = o.order_id
    LEFT JOIN clean_customers c ON o.customer_id = c.customer_id
), dated AS (
    SELECT *,
           CASE WHEN raw_delivery IS NULL THEN shipped + 5
                WHEN raw_delivery < shipped THEN shipped + 3
                ELSE raw_delivery END AS delivered
    FROM linked
)
SELECT shipment_id, order_id, warehouse_id, shipped AS ship_date, delivered AS delivery_date, carrier,
       (delivered - shipped)::INTEGER AS delivery_days, customer_id, region,
       CASE WHEN region = 'North America' AND delivered - shipped <= 7 THEN 1
            WHEN region = 'APAC' AND delivered - shipped <= 12 THEN 1
            ELSE 0 END AS on_time_flag,
       raw_ship, raw_delivery
FROM dated
