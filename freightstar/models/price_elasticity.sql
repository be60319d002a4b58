-- uses: admitted_orders
SELECT category, segment, count(*) AS order_count,
       CASE WHEN count(*) >= 30 AND count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS elasticity,
       CASE WHEN count(*) >= 30 AND count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept
FROM (
    SELECT category, segment, ln(quantity) AS y,
           ln((100 * raw_price::DECIMAL(28, 2))::BIGINT / (100 * base_price::DECIMAL(28, 2))::BIGINT) AS x
    FROM admitted_orders
    WHERE quantity > 0 AND base_price > 0
      AND raw_price BETWEEN 0.5 * base_price::DECIMAL(28, 2) AND 1.5 * base_price::DECIMAL(28, 2)
)
GROUP BY category, segment
