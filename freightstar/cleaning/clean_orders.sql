-- uses: priced_orders
SELECT * EXCLUDE (raw_price) FROM priced_orders
