-- One row per field of each well-shaped line, with its text read as every type that it fits.
WITH split AS (
    SELECT file_id, line_no, feed,
           regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS fields
    FROM raw_csv_lines
    WHERE line_no <> 1 AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
), written AS (
    SELECT file_id, line_no, feed, generate_subscripts(fields, 1) AS field_no, unnest(fields) AS field
    FROM split
    WHERE len(fields) = CASE feed WHEN 'orders' THEN 6 WHEN 'inventory' THEN 5 WHEN 'customers' THEN 4 END
), unquoted AS (
    SELECT * EXCLUDE (field),
           nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
               AS as_text
    FROM written
)
SELECT *,
       CASE WHEN regexp_full_match(as_text, '-?[0-9]+') THEN try_cast(as_text AS BIGINT) END AS as_bigint,
       try_cast(as_bigint AS INTEGER) AS as_int,
       CASE WHEN regexp_full_match(as_text, '-?[0-9]+(\.[0-9][0-9]?)?')
            THEN try_cast(as_text AS DECIMAL(18, 2)) END AS as_money,
       CASE WHEN regexp_full_match(as_text, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                 AND as_text NOT LIKE '0000%'
            THEN try_cast(as_text AS DATE) END AS as_day_of_time,
       CASE WHEN length(as_text) = 10 THEN as_day_of_time END AS as_date
FROM unquoted
