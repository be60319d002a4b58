-- uses: admitted_orders
SELECT year_quarter,
       (row_number() OVER (peers ORDER BY placed DESC, product_id))::INTEGER AS rank_no,
       product_id, placed AS order_estimate, (sum(placed) OVER peers)::BIGINT AS quarter_orders
FROM (SELECT year_quarter, product_id, count(*) AS placed FROM admitted_orders GROUP BY ALL)
WINDOW peers AS (PARTITION BY year_quarter)
QUALIFY rank_no <= 20
