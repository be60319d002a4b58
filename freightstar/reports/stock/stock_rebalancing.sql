-- uses: stock_positions
WITH queued AS (
    SELECT product_id, warehouse_id, balance,
           sum(abs(balance)) OVER (
               PARTITION BY product_id, sign(balance) ORDER BY abs(balance) DESC, warehouse_id
           ) AS ends,
           ends - abs(balance) AS begins
    FROM (SELECT *, stock_quantity::BIGINT - reorder_level AS balance FROM stock_positions)
    WHERE reorder_level >= 0
)
SELECT g.product_id, g.warehouse_id AS from_warehouse_id, t.warehouse_id AS to_warehouse_id,
       (least(g.ends, t.ends) - greatest(g.begins, t.begins))::BIGINT AS transfer_units
FROM queued g JOIN queued t ON g.product_id = t.product_id
WHERE g.balance > 0 AND t.balance < 0 AND transfer_units > 0
