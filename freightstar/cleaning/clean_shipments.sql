-- uses: repaired_shipments
SELECT * EXCLUDE (raw_ship, raw_delivery) FROM repaired_shipments
