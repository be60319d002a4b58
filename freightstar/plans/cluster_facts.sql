-- uses: dim_date, fact_orders, fact_shipments
SELECT table_name, year_month, count(*) AS row_count, min(date_key) AS min_date_key,
       max(date_key) AS max_date_key, count(DISTINCT parent_id) AS distinct_refs
FROM (
    SELECT 'fact_orders' AS table_name, order_date_key AS date_key, customer_id AS parent_id FROM fact_orders
    UNION ALL
    SELECT 'fact_shipments', ship_date_key, order_id FROM fact_shipments
)
JOIN dim_date USING (date_key)
GROUP BY table_name, year_month
