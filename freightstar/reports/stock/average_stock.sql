-- uses: admitted_orders, stock_snapshots
SELECT warehouse_id, product_id, category,
       coalesce(avg(stock_quantity) FILTER (count_date >= (SELECT min(order_date) FROM admitted_orders)),
                arg_max(stock_quantity, count_date)) AS held
FROM stock_snapshots
WHERE count_date <= (SELECT max(order_date) FROM admitted_orders)
GROUP BY warehouse_id, product_id, category
