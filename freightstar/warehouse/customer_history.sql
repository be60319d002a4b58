-- uses: clean_customers
WITH states AS (
    SELECT customer_id, segment, country, NULL::TIMESTAMP AS valid_from FROM clean_customers
    UNION ALL
    SELECT customer_id, segment, country, updated_at
    FROM raw_customer_updates
    QUALIFY row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY update_id DESC) = 1
), changes AS (
    SELECT * FROM states
    WINDOW life AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER life = 1
         OR segment IS DISTINCT FROM lag(segment) OVER life
         OR country IS DISTINCT FROM lag(country) OVER life
)
SELECT customer_id, (row_number() OVER life)::INTEGER AS version_no, segment, country,
       CASE WHEN country IN ('Canada', 'USA') THEN 'North America' ELSE 'APAC' END AS region,
       valid_from, lead(valid_from) OVER life AS valid_to,
       lead(valid_from) OVER life IS NULL AS is_current
FROM changes
WINDOW life AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
