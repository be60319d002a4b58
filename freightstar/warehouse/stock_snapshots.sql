-- uses: admitted_counts
SELECT * FROM admitted_counts
QUALIFY row_number() OVER (
    PARTITION BY warehouse_id, product_id, count_date
    ORDER BY inventory_date DESC, stock_level, reorder_point DESC NULLS LAST
) = 1
