-- uses: admitted_orders, admitted_shipments, stock_positions, dim_supplier
WITH waiting AS (
    SELECT order_id, product_id, quantity,
           sum(quantity) OVER (PARTITION BY product_id ORDER BY order_date, order_id) - quantity AS ahead,
           (SELECT sum(stock_quantity) FROM stock_positions p WHERE p.product_id = o.product_id) AS stock,
           (SELECT min(lead_time_days) FROM dim_supplier s
            WHERE s.product_id = o.product_id AND lead_time_days >= 0) AS lead_days
    FROM admitted_orders o
    WHERE quantity > 0 AND year(order_date) < 2025
      AND order_id NOT IN (SELECT order_id FROM admitted_shipments WHERE year(ship_date) < 2025)
)
SELECT order_id, product_id,
       least(quantity, greatest(coalesce(stock, 0) - ahead, 0))::BIGINT AS allocated_units,
       quantity - allocated_units AS short_units,
       CASE WHEN short_units = 0 THEN DATE '2024-12-31'
            WHEN lead_days <= DATE '9999-12-31' - DATE '2024-12-31' THEN DATE '2024-12-31' + lead_days
       END AS available_date
FROM waiting
