-- uses: dim_product, admitted_orders, admitted_shipments, stock_snapshots, filled_suppliers
WITH entries AS (
    SELECT product_id, revenue AS earned, raw_price IS NULL AS price_filled
    FROM admitted_orders WHERE order_date <= DATE '2024-09-30'
    UNION ALL BY NAME
    SELECT product_id, on_time_flag,
           raw_ship IS DISTINCT FROM ship_date OR raw_delivery IS DISTINCT FROM delivery_date AS repaired
    FROM admitted_shipments WHERE ship_date <= DATE '2024-09-30'
    UNION ALL BY NAME
    SELECT product_id, stock_quantity, reorder_level
    FROM stock_snapshots WHERE count_date <= DATE '2024-09-30'
    QUALIFY count_date = max(count_date) OVER (PARTITION BY warehouse_id, product_id)
    UNION ALL BY NAME
    SELECT DISTINCT product_id, supplier_id, lead_time_missing FROM filled_suppliers
)
SELECT product_id, count(earned) AS order_count, coalesce(sum(earned), 0) AS revenue,
       count(*) FILTER (price_filled) AS filled_price_count,
       count(on_time_flag) AS shipment_count, count(*) FILTER (on_time_flag = 1) AS on_time_count,
       count(*) FILTER (repaired) AS repaired_count,
       coalesce(sum(stock_quantity), 0)::BIGINT AS stock_units,
       count(*) FILTER (stock_quantity <= reorder_level) AS at_risk_count,
       count(supplier_id) AS supplier_count, count(*) FILTER (lead_time_missing) AS filled_lead_count
FROM dim_product LEFT JOIN entries USING (product_id)
GROUP BY product_id
