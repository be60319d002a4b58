-- uses: admitted_counts, fact_inventory
WITH counted AS (
    SELECT product_id, count(*) AS counted_rows, sum(stock_quantity)::BIGINT AS counted_units
    FROM admitted_counts GROUP BY product_id
)
SELECT product_id, count(DISTINCT supplier_id) AS supplier_count, counted_rows, counted_units,
       count(supplier_id) AS fact_rows, coalesce(sum(stock_quantity), 0)::BIGINT AS fact_units,
       CASE count(DISTINCT supplier_id) WHEN 0 THEN 'lost' WHEN 1 THEN 'exact' ELSE 'repeated' END AS effect
FROM counted LEFT JOIN fact_inventory USING (product_id)
GROUP BY product_id, counted_rows, counted_units
