-- uses: admitted_shipments, stock_snapshots
SELECT shipment_id, s.warehouse_id, s.product_id, count_date, stock_quantity,
       (ship_date - count_date)::INTEGER AS age_days,
       CASE WHEN count_date IS NULL THEN 'uncounted'
            WHEN stock_quantity < quantity THEN 'short'
            ELSE 'covered' END AS coverage
FROM admitted_shipments s
ASOF LEFT JOIN stock_snapshots c
  ON s.warehouse_id = c.warehouse_id AND s.product_id = c.product_id AND ship_date >= count_date
