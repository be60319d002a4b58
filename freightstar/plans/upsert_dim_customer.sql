-- uses: dim_customer, customer_history
SELECT h.customer_id, h.segment, h.country, h.region,
       CASE WHEN d.customer_id IS NULL THEN 'inserted'
            WHEN h.segment IS DISTINCT FROM d.segment OR h.country IS DISTINCT FROM d.country THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM customer_history h LEFT JOIN dim_customer d ON h.customer_id = d.customer_id
WHERE is_current
