-- uses: admitted_orders
SELECT unnest(generate_series(
    date_trunc('month', min(order_date)), date_trunc('month', max(order_date)), INTERVAL 1 MONTH
))::DATE AS first_day
FROM admitted_orders
