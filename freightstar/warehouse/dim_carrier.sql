SELECT DISTINCT carrier AS carrier_name FROM raw_shipments
