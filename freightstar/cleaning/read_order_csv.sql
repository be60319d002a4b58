-- uses: uploaded_fields
WITH good AS (
    SELECT file_id, line_no,
           max(as_bigint) FILTER (field_no = 1) AS order_id,
           max(as_date) FILTER (field_no = 2) AS order_date,
           max(as_bigint) FILTER (field_no = 3) AS customer_id,
           max(as_bigint) FILTER (field_no = 4) AS product_id,
           max(as_int) FILTER (field_no = 5) AS quantity,
           max(as_money) FILTER (field_no = 6) AS unit_price
    FROM uploaded_fields
    WHERE feed = 'orders'
    GROUP BY file_id, line_no
    HAVING bool_and(as_text IS NULL OR CASE field_no WHEN 2 THEN as_date IS NOT NULL
                                                     WHEN 5 THEN as_int IS NOT NULL
                                                     WHEN 6 THEN as_money IS NOT NULL
                                                     ELSE as_bigint IS NOT NULL END)
)
SELECT l.file_id, l.line_no,
       CASE WHEN g.file_id IS NOT NULL THEN 'ok'
            WHEN f.file_id IS NOT NULL THEN 'bad_value'
            ELSE 'bad_shape' END AS status,
       g.* EXCLUDE (file_id, line_no)
FROM raw_csv_lines l
LEFT JOIN good g ON l.file_id = g.file_id AND l.line_no = g.line_no
LEFT JOIN uploaded_fields f ON l.file_id = f.file_id AND l.line_no = f.line_no AND f.field_no = 1
WHERE l.feed = 'orders' AND l.line_no <> 1
