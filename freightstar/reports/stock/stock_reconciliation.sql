-- uses: stock_snapshots, admitted_shipments
WITH steps AS (
    SELECT warehouse_id, product_id, lag(count_date) OVER shelf AS from_date, count_date AS to_date,
           lag(stock_quantity) OVER shelf AS opening_units, stock_quantity AS closing_units
    FROM stock_snapshots
    WINDOW shelf AS (PARTITION BY warehouse_id, product_id ORDER BY count_date)
    QUALIFY from_date IS NOT NULL
), firsts AS (
    FROM admitted_shipments
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ship_date, shipment_id) = 1
)
SELECT *, shipped_units + closing_units - opening_units AS unexplained_units
FROM (
    SELECT s.*, coalesce(sum(quantity), 0)::BIGINT AS shipped_units
    FROM steps s LEFT JOIN firsts f
      ON s.warehouse_id = f.warehouse_id AND s.product_id = f.product_id
     AND ship_date > from_date AND ship_date <= to_date
    GROUP BY ALL
)
