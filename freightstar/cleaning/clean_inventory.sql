SELECT * REPLACE (CASE WHEN stock_level < 0 THEN 0 ELSE stock_level END AS stock_level)
FROM raw_inventory
