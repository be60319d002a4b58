-- uses: uploaded_fields, dim_product, dim_supplier
WITH fields AS (
    SELECT *, as_text IN ('NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan', 'None') AS is_token,
           if(feed = 'orders', ['order', 'day', 'customer', 'product', 'units', 'price'],
              ['warehouse', 'product', 'units', 'reorder', 'moment'])[field_no] AS meaning
    FROM uploaded_fields WHERE feed IN ('orders', 'inventory')
), well_formed AS (
    SELECT file_id, line_no, feed, count(*) FILTER (is_token) AS tokens,
           max(as_bigint) FILTER (meaning = 'order') AS order_id,
           max(as_bigint) FILTER (meaning = 'customer') AS customer_id,
           max(as_bigint) FILTER (meaning = 'product') AS product_id,
           max(as_bigint) FILTER (meaning = 'warehouse') AS warehouse_id,
           max(as_int) FILTER (meaning = 'units') AS units,
           max(as_money) FILTER (meaning = 'price') AS price,
           max(as_day_of_time) AS dated
    FROM fields
    GROUP BY file_id, line_no, feed
    HAVING bool_and(as_text IS NULL OR is_token
                    OR CASE WHEN meaning = 'day' THEN as_date IS NOT NULL
                            WHEN meaning = 'moment' THEN as_day_of_time IS NOT NULL
                            WHEN meaning = 'price' THEN as_money IS NOT NULL
                            WHEN meaning IN ('units', 'reorder') THEN as_int IS NOT NULL
                            ELSE as_bigint IS NOT NULL END)
), valued AS (
    SELECT w.*,
           if(feed = 'orders',
              try_cast(units * coalesce(price, base_price)::DECIMAL(28, 2) AS DECIMAL(18, 2)),
              greatest(units, 0) * suppliers) AS amount
    FROM well_formed w JOIN dim_product USING (product_id)
    LEFT JOIN (SELECT product_id, count(*) AS suppliers FROM dim_supplier GROUP BY ALL) USING (product_id)
    WHERE year(dated) BETWEEN 2019 AND 2025 AND units IS NOT NULL
      AND (order_id IS NOT NULL AND customer_id IN (SELECT customer_id FROM raw_customers)
           OR warehouse_id IN (SELECT warehouse_id FROM raw_warehouses))
), qualifying AS (
    SELECT file_id, line_no, amount,
           order_id IS NULL OR row_number() OVER (PARTITION BY order_id ORDER BY file_id, line_no) = 1
               AS loads
    FROM valued WHERE amount IS NOT NULL
)
SELECT file_id, feed, count(*) FILTER (line_no <> 1) AS line_count,
       line_count - count(tokens) AS malformed_lines, count(tokens) - count(loads) AS rejected_lines,
       count(*) FILTER (NOT loads) AS repeated_lines, count(*) FILTER (loads) AS loaded_lines,
       coalesce(sum(tokens), 0)::BIGINT AS token_count,
       coalesce(sum(amount) FILTER (loads), 0) AS control_total
FROM raw_csv_lines LEFT JOIN well_formed USING (file_id, line_no, feed)
LEFT JOIN qualifying USING (file_id, line_no)
WHERE feed IN ('orders', 'inventory')
GROUP BY file_id, feed
