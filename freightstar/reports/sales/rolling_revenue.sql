-- uses: admitted_orders
WITH daily AS (
    SELECT customer_id, order_date, sum(revenue) AS day_revenue, count(*) AS placed
    FROM admitted_orders GROUP BY ALL
)
SELECT d.customer_id, d.order_date, d.day_revenue,
       sum(e.day_revenue) AS revenue_30d, sum(e.placed)::BIGINT AS orders_30d,
       sum(e.day_revenue)::DOUBLE / 30 AS daily_mean_30d
FROM daily d
JOIN daily e ON d.customer_id = e.customer_id AND d.order_date - e.order_date BETWEEN 0 AND 29
GROUP BY d.customer_id, d.order_date, d.day_revenue
