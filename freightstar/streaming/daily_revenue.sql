-- uses: admitted_orders
SELECT order_date, category, count(*) AS order_count, sum(quantity)::BIGINT AS units, sum(revenue) AS revenue
FROM admitted_orders
GROUP BY order_date, category
