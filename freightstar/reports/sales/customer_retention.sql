-- uses: admitted_orders
WITH joined AS (
    SELECT customer_id, min(order_date) AS first_order, min(year_month) AS first_month,
           count(*) OVER (PARTITION BY first_month) AS cohort_size
    FROM admitted_orders GROUP BY customer_id
)
SELECT first_month, datediff('month', first_order, order_date)::INTEGER AS months_since,
       count(DISTINCT customer_id) AS active_customers,
       100 * active_customers / max(cohort_size) AS retention_pct, sum(revenue) AS revenue
FROM admitted_orders JOIN joined USING (customer_id)
GROUP BY first_month, months_since
