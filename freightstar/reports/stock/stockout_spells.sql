-- uses: stock_snapshots
WITH runs AS (
    SELECT *, count(*) FILTER (stock_quantity > 0) OVER shelf AS run_no, lead(count_date) OVER shelf AS next_date
    FROM stock_snapshots
    WINDOW shelf AS (PARTITION BY warehouse_id, product_id ORDER BY count_date)
)
SELECT warehouse_id, product_id, min(count_date) AS start_date, max(count_date) AS last_empty_date,
       count(*) AS snapshot_count, last(next_date ORDER BY count_date) AS restock_date,
       (restock_date - start_date)::INTEGER AS days_out
FROM runs
WHERE stock_quantity = 0
GROUP BY warehouse_id, product_id, run_no
