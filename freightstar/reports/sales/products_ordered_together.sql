-- uses: admitted_orders
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets,
           count(DISTINCT (customer_id, order_date)) OVER () AS all_baskets
    FROM (SELECT DISTINCT customer_id, order_date, product_id FROM admitted_orders WHERE quantity > 0)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       pair_baskets / a.baskets AS confidence_ab, pair_baskets / b.baskets AS confidence_ba,
       pair_baskets * a.all_baskets / (a.baskets * b.baskets) AS lift
FROM items a JOIN items b USING (customer_id, order_date)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets, a.all_baskets
HAVING pair_baskets >= 3 AND pair_baskets * 10000 >= a.all_baskets
