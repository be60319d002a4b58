-- uses: admitted_orders, order_months
WITH cells AS (
    SELECT product_id, unnest((SELECT list(strftime(first_day, '%Y-%m')) FROM order_months)) AS year_month
    FROM (SELECT DISTINCT product_id FROM admitted_orders)
), monthly AS (
    SELECT product_id, year_month, coalesce(sum(o.revenue), 0) AS revenue
    FROM cells LEFT JOIN admitted_orders o USING (product_id, year_month)
    GROUP BY product_id, year_month
), compared AS (
    SELECT *, lag(revenue) OVER life AS prev_month_revenue, lag(revenue, 12) OVER life AS prev_year_revenue
    FROM monthly
    WINDOW life AS (PARTITION BY product_id ORDER BY year_month)
)
SELECT *,
       100 * (revenue - prev_month_revenue)::DOUBLE / nullif(prev_month_revenue, 0)::DOUBLE AS mom_pct,
       100 * (revenue - prev_year_revenue)::DOUBLE / nullif(prev_year_revenue, 0)::DOUBLE AS yoy_pct
FROM compared
