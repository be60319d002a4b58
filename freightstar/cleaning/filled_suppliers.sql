SELECT supplier_id, product_id, country,
       round(coalesce(usable, median(usable) OVER ()))::INTEGER AS lead_time_days,
       usable IS NULL AS lead_time_missing
FROM (
    SELECT *,
           CASE WHEN NOT isnan(lead_time_days) AND lead_time_days BETWEEN -2147483648 AND 2147483647
                THEN lead_time_days END AS usable
    FROM raw_suppliers
)
