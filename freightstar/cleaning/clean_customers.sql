SELECT customer_id, segment, country,
       CASE WHEN country IN ('Canada', 'USA') THEN 'North America' ELSE 'APAC' END AS region
FROM raw_customers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY line_no) = 1
