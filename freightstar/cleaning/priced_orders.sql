SELECT o.* REPLACE (coalesce(o.unit_price, p.base_price) AS unit_price),
       try_cast(o.quantity * coalesce(o.unit_price, p.base_price)::DECIMAL(28, 2) AS DECIMAL(18, 2))
           AS revenue,
       o.unit_price AS raw_price
FROM raw_orders o
LEFT JOIN (SELECT DISTINCT * FROM raw_products) p ON o.product_id = p.product_id
