-- uses: dim_supplier, admitted_shipments, stock_positions
WITH late AS (
    SELECT product_id, count(*) FILTER (on_time_flag = 0) / count(*) AS part
    FROM admitted_shipments GROUP BY product_id
), low AS (
    SELECT product_id, count(*) FILTER (stock_quantity <= reorder_level) / count(*) AS part
    FROM stock_positions GROUP BY product_id
), parts AS (
    SELECT supplier_id, product_id,
           coalesce((lead_time_days::DOUBLE - min(lead_time_days) OVER ())
               / nullif(max(lead_time_days::DOUBLE) OVER () - min(lead_time_days) OVER (), 0), 0) AS lead_score,
           coalesce(late.part, 0) AS late_share, coalesce(low.part, 0) AS at_risk_share
    FROM dim_supplier LEFT JOIN late USING (product_id) LEFT JOIN low USING (product_id)
)
SELECT *, 50 * lead_score + 30 * late_share + 20 * at_risk_share AS risk_score,
       dense_rank() OVER (ORDER BY risk_score DESC) AS risk_rank
FROM parts
