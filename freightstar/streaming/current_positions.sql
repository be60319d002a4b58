-- uses: stock_snapshots
SELECT warehouse_id, product_id, inventory_date AS counted_at, stock_quantity, reorder_level,
       CASE WHEN stock_quantity = 0 THEN 'stockout'
            WHEN stock_quantity <= reorder_level THEN 'reorder'
            ELSE 'ok' END AS alert
FROM stock_snapshots
QUALIFY row_number() OVER (PARTITION BY warehouse_id, product_id ORDER BY count_date DESC) = 1
