-- uses: admitted_orders, admitted_shipments, order_months
SELECT month_end,
       CASE WHEN month_end - order_date > 90 THEN '91+'
            WHEN month_end - order_date > 30 THEN '31-90'
            WHEN month_end - order_date > 7 THEN '8-30'
            ELSE '0-7' END AS age_band,
       count(*) AS order_count, sum(o.revenue) AS revenue
FROM (SELECT last_day(first_day) AS month_end FROM order_months)
JOIN admitted_orders o ON order_date <= month_end
WHERE NOT EXISTS (SELECT 1 FROM admitted_shipments s WHERE s.order_id = o.order_id AND ship_date <= month_end)
GROUP BY ALL
