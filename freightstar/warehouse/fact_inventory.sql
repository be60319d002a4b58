-- uses: admitted_counts, dim_supplier
SELECT strftime(count_date, '%Y%m%d')::INTEGER AS date_key, product_id, warehouse_id, supplier_id,
       stock_quantity, reorder_level
FROM admitted_counts JOIN dim_supplier USING (product_id)
