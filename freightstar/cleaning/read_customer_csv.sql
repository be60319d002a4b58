-- uses: uploaded_fields
WITH lines AS (
    SELECT max(as_bigint) FILTER (field_no = 1) AS customer_id,
           max(as_text) FILTER (field_no = 2) AS segment,
           max(as_text) FILTER (field_no = 3) AS country,
           max(as_text) FILTER (field_no = 4) AS region,
           file_id, line_no
    FROM uploaded_fields
    WHERE feed = 'customers'
    GROUP BY file_id, line_no
)
SELECT *, count(*) OVER (PARTITION BY customer_id) AS line_count
FROM lines
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY file_id, line_no) = 1
