-- uses: admitted_orders
SELECT *,
       sum(day_revenue) OVER (PARTITION BY category, date_trunc('month', order_date) ORDER BY order_date)
           AS mtd_revenue,
       sum(day_revenue) OVER (PARTITION BY category, date_trunc('quarter', order_date) ORDER BY order_date)
           AS qtd_revenue,
       sum(day_revenue) OVER (PARTITION BY category, year(order_date) ORDER BY order_date) AS ytd_revenue
FROM (SELECT category, order_date, sum(revenue) AS day_revenue FROM admitted_orders GROUP BY ALL)
