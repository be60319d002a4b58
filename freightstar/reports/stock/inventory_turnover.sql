-- uses: admitted_orders, average_stock, dim_product
SELECT product_id, coalesce(sold, 0)::BIGINT AS units_sold, coalesce(held, 0) AS avg_units_held,
       units_sold / nullif(avg_units_held, 0) AS turnover
FROM dim_product
LEFT JOIN (SELECT product_id, sum(quantity) AS sold FROM admitted_orders GROUP BY ALL) USING (product_id)
LEFT JOIN (SELECT product_id, sum(held) AS held FROM average_stock GROUP BY ALL) USING (product_id)
