-- uses: priced_orders, clean_customers, dim_product
SELECT DISTINCT o.*, c.segment, c.country, c.region, p.category, p.base_price,
       strftime(order_date, '%Y-%m') AS year_month,
       year(order_date) || '-Q' || quarter(order_date) AS year_quarter
FROM priced_orders o
JOIN clean_customers c ON o.customer_id = c.customer_id
JOIN dim_product p ON o.product_id = p.product_id
WHERE year(order_date) BETWEEN 2019 AND 2025 AND revenue IS NOT NULL
