-- uses: stock_snapshots
SELECT warehouse_id, product_id, strftime(count_date, '%Y%m%d')::INTEGER AS date_key,
       stock_quantity, reorder_level
FROM stock_snapshots
