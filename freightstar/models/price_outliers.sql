-- Exact in 128-bit integers, which is enough for prices of up to about a trillion.
-- uses: admitted_orders
WITH RECURSIVE tested AS (
    SELECT order_id, product_id, unit_price, (unit_price::DECIMAL(28, 2) * 100)::HUGEINT AS x,
           0 AS round_no, false AS removed, true AS goes_on
    FROM admitted_orders WHERE raw_price IS NOT NULL
    UNION ALL
    SELECT *, bool_or(is_far) OVER (PARTITION BY product_id)
    FROM (
        SELECT order_id, product_id, unit_price, x, round_no + 1,
               (n * x - s) * (n * x - s) > 9 * (n * q - s * s) AS is_far
        FROM (
            SELECT *, count(*) OVER peers AS n, sum(x) OVER peers AS s, sum(x * x) OVER peers AS q
            FROM tested WHERE goes_on AND NOT removed
            WINDOW peers AS (PARTITION BY product_id)
        )
    )
)
SELECT order_id, product_id, unit_price, round_no, typical_price
FROM tested
JOIN (SELECT product_id, sum(x)::DOUBLE / count(*) / 100 AS typical_price FROM tested WHERE NOT goes_on GROUP BY ALL)
    USING (product_id)
WHERE removed
