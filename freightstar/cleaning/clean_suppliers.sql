-- uses: filled_suppliers
SELECT * EXCLUDE (lead_time_missing) FROM filled_suppliers
