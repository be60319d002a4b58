-- uses: admitted_orders
WITH ranked AS (
    SELECT *, row_number() OVER best AS rank_no, sum(earned) OVER best AS reached, sum(earned) OVER () AS total
    FROM (SELECT product_id, sum(revenue) AS earned FROM admitted_orders GROUP BY product_id)
    WHERE earned > 0
    WINDOW best AS (ORDER BY earned DESC, product_id)
)
SELECT product_id, earned AS revenue, rank_no, 100 * reached::DOUBLE / total::DOUBLE AS cumulative_pct,
       CASE WHEN 100 * (reached - earned) < 80 * total THEN 'A'
            WHEN 100 * (reached - earned) < 95 * total THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
