-- uses: admitted_orders
SELECT *, 100 * revenue::DOUBLE / nullif(list_revenue, 0)::DOUBLE AS realisation_pct
FROM (
    SELECT category, segment, count(*) AS order_count,
           count(*) FILTER (unit_price < base_price) AS below_list_count,
           sum(revenue) AS revenue, sum(quantity * base_price::DECIMAL(28, 2)) AS list_revenue
    FROM admitted_orders
    WHERE raw_price IS NOT NULL AND base_price IS NOT NULL
    GROUP BY category, segment
)
