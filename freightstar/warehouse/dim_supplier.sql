-- uses: clean_suppliers
SELECT DISTINCT * FROM clean_suppliers WHERE product_id IS NOT NULL
