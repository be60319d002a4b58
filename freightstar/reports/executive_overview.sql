-- uses: admitted_orders, admitted_shipments, stock_snapshots, average_stock
WITH entries AS (
    SELECT category, revenue AS earned, quantity FROM admitted_orders
    UNION ALL BY NAME SELECT category, on_time_flag FROM admitted_shipments
    UNION ALL BY NAME SELECT category, held FROM average_stock
    UNION ALL BY NAME SELECT category FROM stock_snapshots
)
SELECT grouping(category) = 1 AS is_total, category,
       coalesce(sum(earned), 0) AS revenue,
       coalesce(sum(quantity), 0)::BIGINT AS units_sold,
       coalesce(sum(held), 0) AS avg_units_held,
       units_sold / nullif(avg_units_held, 0) AS turnover,
       (SELECT max(order_date) - min(order_date) + 1 FROM admitted_orders)
           * avg_units_held / nullif(units_sold, 0) AS days_of_inventory,
       count(on_time_flag) AS shipment_count,
       100 * sum(on_time_flag)::DOUBLE / nullif(count(on_time_flag), 0) AS on_time_pct
FROM entries
GROUP BY ROLLUP (category)
