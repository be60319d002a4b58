-- uses: admitted_orders
SELECT region, year_quarter,
       (row_number() OVER (peers ORDER BY spent DESC, customer_id))::INTEGER AS rank_no,
       customer_id, spent AS revenue,
       100 * spent::DOUBLE / nullif(sum(spent) OVER peers, 0)::DOUBLE AS share_pct
FROM (SELECT region, year_quarter, customer_id, sum(revenue) AS spent FROM admitted_orders GROUP BY ALL)
WINDOW peers AS (PARTITION BY region, year_quarter)
QUALIFY rank_no <= 10
