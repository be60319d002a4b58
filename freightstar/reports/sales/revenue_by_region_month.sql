-- uses: admitted_orders
SELECT region, year_month, count(*) AS order_count, sum(quantity)::BIGINT AS units, sum(revenue) AS revenue
FROM admitted_orders
GROUP BY region, year_month
