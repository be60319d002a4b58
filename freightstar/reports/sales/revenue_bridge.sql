-- uses: admitted_orders
WITH yearly AS (
    SELECT category, product_id, year(order_date)::INTEGER AS year,
           sum(quantity) AS units, sum(revenue) AS earned
    FROM admitted_orders GROUP BY ALL
), paired AS (
    SELECT coalesce(n.category, o.category) AS category, coalesce(n.year, o.year + 1) AS year,
           coalesce(o.earned, 0) AS before, coalesce(n.earned, 0) AS after,
           CASE WHEN n.units > 0 AND o.units > 0
                THEN ((n.units - o.units) * (100 * o.earned)::HUGEINT // o.units)::DECIMAL(35, 0) * 0.01
           END AS volume
    FROM yearly n FULL JOIN yearly o ON n.product_id = o.product_id AND n.year = o.year + 1
)
SELECT category, year, sum(before) AS prev_year_revenue,
       coalesce(sum(volume), 0) AS volume_effect,
       coalesce(sum(after - before - volume), 0) AS price_effect,
       coalesce(sum(after - before) FILTER (volume IS NULL), 0) AS range_effect,
       sum(after) AS revenue
FROM paired
WHERE year > (SELECT min(year) FROM yearly) AND year <= (SELECT max(year) FROM yearly)
GROUP BY category, year
