-- uses: admitted_orders
WITH demands AS (
    SELECT product_id, order_date, sum(quantity)::DOUBLE AS units,
           (order_date - lag(order_date) OVER (PARTITION BY product_id ORDER BY order_date))::DOUBLE AS gap
    FROM admitted_orders
    GROUP BY product_id, order_date
    HAVING sum(quantity) > 0
)
SELECT product_id, count(*) AS demand_days,
       list_reduce(list(units ORDER BY order_date), lambda so_far, latest: 0.9 * so_far + 0.1 * latest)
           AS smoothed_units,
       list_reduce(list(gap ORDER BY order_date)[2:], lambda so_far, latest: 0.9 * so_far + 0.1 * latest)
           AS smoothed_gap,
       smoothed_units / smoothed_gap AS daily_rate
FROM demands
GROUP BY product_id
HAVING count(*) >= 2
