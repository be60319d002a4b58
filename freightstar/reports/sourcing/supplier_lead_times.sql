-- uses: filled_suppliers
SELECT country, count(*) AS supplier_count, count(*) FILTER (lead_time_missing) AS missing_count,
       min(lead_time_days) AS min_days, avg(lead_time_days) AS mean_days,
       median(lead_time_days::DOUBLE) AS median_days, max(lead_time_days) AS max_days
FROM (SELECT DISTINCT * FROM filled_suppliers WHERE product_id IS NOT NULL)
GROUP BY country
