-- uses: admitted_orders
SELECT order_id, strftime(order_date, '%Y%m%d')::INTEGER AS order_date_key, customer_id, product_id,
       quantity, unit_price, revenue
FROM admitted_orders
