-- uses: admitted_orders, dim_supplier
WITH cells AS (
    SELECT product_id, unnest((
        SELECT generate_series(min(order_date), max(order_date), INTERVAL 1 DAY) FROM admitted_orders
    ))::DATE AS order_date
    FROM (SELECT DISTINCT product_id FROM admitted_orders)
), daily AS (
    SELECT product_id, order_date, coalesce(sum(quantity), 0) AS units
    FROM cells LEFT JOIN admitted_orders USING (product_id, order_date)
    GROUP BY product_id, order_date
), demand AS (
    SELECT product_id, avg(units) AS mean_daily, stddev_pop(units) AS stddev_daily FROM daily GROUP BY ALL
), supply AS (
    SELECT product_id, avg(lead_time_days) AS lead_days FROM dim_supplier WHERE lead_time_days >= 0 GROUP BY ALL
)
SELECT *, 1.65 * stddev_daily * sqrt(lead_days) AS safety_units,
       mean_daily * lead_days + safety_units AS reorder_units
FROM demand LEFT JOIN supply USING (product_id)
