-- uses: admitted_orders
SELECT grouping(region, segment, category, year_quarter)::INTEGER AS total_mask,
       region, segment, category, year_quarter,
       count(*) AS order_count, count(DISTINCT customer_id) AS customer_count,
       sum(quantity)::BIGINT AS units, sum(revenue) AS revenue
FROM admitted_orders
GROUP BY CUBE (region, segment, category, year_quarter)
HAVING count(*) > 0
