-- uses: admitted_orders, dim_product
WITH classed AS (
    SELECT product_id,
           CASE WHEN count(supplier_id) = 0 THEN 'none'
                WHEN count(DISTINCT supplier_id) = 1 THEN 'single_supplier'
                WHEN count(DISTINCT [country]) = 1 THEN 'single_country'
                ELSE 'diverse' END AS sourcing,
           CASE WHEN sourcing LIKE 'single%' THEN max(country) END AS origin
    FROM dim_product LEFT JOIN raw_suppliers USING (product_id)
    GROUP BY product_id
)
SELECT sourcing, origin AS country, count(DISTINCT product_id) AS product_count,
       coalesce(sum(o.revenue), 0) AS revenue
FROM classed LEFT JOIN admitted_orders o USING (product_id)
GROUP BY sourcing, origin
