WITH folded AS (
    SELECT *, lower(regexp_replace(region, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')) AS typed
    FROM raw_customers
), labelled AS (
    SELECT line_no, customer_id,
           CASE WHEN typed IN ('na', 'north america') THEN 'North America'
                WHEN typed IN ('apac', 'asia pacific') THEN 'APAC'
                WHEN typed = '' THEN ''
                ELSE array_to_string([
                    CASE WHEN i > 1 AND regexp_matches(typed[i - 1], '\p{Ll}')
                         THEN typed[i] ELSE upper(typed[i]) END
                    FOR i IN range(1, length(typed) + 1)
                ], '') END AS region_label,
           CASE WHEN country IN ('Canada', 'USA') THEN 'North America' ELSE 'APAC' END AS country_region
    FROM folded
)
SELECT *, region_label IS DISTINCT FROM country_region AS overridden FROM labelled
