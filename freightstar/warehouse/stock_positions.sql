-- uses: stock_snapshots
SELECT * FROM stock_snapshots
WHERE count_date <= DATE '2024-12-31'
QUALIFY row_number() OVER (PARTITION BY warehouse_id, product_id ORDER BY count_date DESC) = 1
