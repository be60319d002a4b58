-- uses: admitted_orders, customer_history
SELECT year_month, h.segment, h.region, count(*) AS order_count, sum(revenue) AS revenue
FROM admitted_orders o
JOIN customer_history h
  ON o.customer_id = h.customer_id
 AND coalesce(valid_from <= order_date, true)
 AND coalesce(valid_to > order_date, true)
GROUP BY year_month, h.segment, h.region
