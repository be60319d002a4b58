-- uses: uploaded_fields
SELECT file_id, line_no,
       max(as_bigint) FILTER (field_no = 1) AS warehouse_id,
       max(as_bigint) FILTER (field_no = 2) AS product_id,
       max(as_int) FILTER (field_no = 3) AS stock_quantity,
       max(as_int) FILTER (field_no = 4) AS reorder_level,
       max(as_day_of_time) FILTER (field_no = 5) AS inventory_date
FROM uploaded_fields
WHERE feed = 'inventory'
GROUP BY file_id, line_no
HAVING bool_and(as_text IS NULL OR CASE WHEN field_no <= 2 THEN as_bigint IS NOT NULL
                                        WHEN field_no <= 4 THEN as_int IS NOT NULL
                                        ELSE as_day_of_time IS NOT NULL END)
