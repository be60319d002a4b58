-- uses: uploaded_fields
SELECT file_id, feed, field_no::INTEGER AS field_no,
       CASE count(as_text)
            WHEN 0 THEN 'empty'
            WHEN count(as_bigint) THEN 'bigint'
            WHEN count(*) FILTER (regexp_full_match(as_text, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
            WHEN count(as_date) THEN 'date'
            WHEN count(as_day_of_time) THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
       count(as_text) AS value_count,
       count(*) - count(as_text) AS null_count
FROM uploaded_fields
GROUP BY file_id, feed, field_no
