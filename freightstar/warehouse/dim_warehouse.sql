SELECT DISTINCT * FROM raw_warehouses
