-- uses: stock_positions, dim_warehouse
SELECT warehouse_id, count(product_id) AS position_count,
       count(*) FILTER (stock_quantity = 0) AS stockout_count,
       count(*) FILTER (stock_quantity <= reorder_level) AS at_risk_count,
       coalesce(sum(reorder_level::BIGINT - stock_quantity) FILTER (stock_quantity <= reorder_level), 0)::BIGINT
           AS shortfall_units
FROM dim_warehouse LEFT JOIN stock_positions USING (warehouse_id)
GROUP BY warehouse_id
