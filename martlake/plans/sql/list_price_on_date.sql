WITH d AS (SELECT DISTINCT product_id, CAST(start_date AS DATE) AS on_date FROM price_history),
req AS (SELECT product_id, on_date FROM d UNION SELECT product_id, CAST(on_date + INTERVAL 1 DAY AS DATE) FROM d)
SELECT r.product_id, r.on_date,
  (SELECT max(ph.list_price) FROM price_history ph WHERE ph.product_id = r.product_id
     AND ph.start_date = CAST(r.on_date AS TIMESTAMP) AND ph.product_id IN (SELECT product_id FROM products)) AS list_price
FROM req r
