-- uses: admitted_orders, dim_date
SELECT d.*, count(order_id) AS order_count, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(o.revenue), 0) AS revenue
FROM dim_date d LEFT JOIN admitted_orders o ON order_date = full_date
GROUP BY ALL
