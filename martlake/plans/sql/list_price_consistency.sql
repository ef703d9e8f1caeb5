WITH latest AS (
  SELECT product_id, arg_max(start_date, (start_date, list_price)) AS period_start,
         arg_max(list_price, (start_date, list_price)) AS history_price
  FROM price_history GROUP BY product_id)
SELECT p.product_id, p.list_price AS catalog_price, l.history_price, l.period_start,
  CAST(p.list_price - l.history_price AS DECIMAL(20,4)) AS difference
FROM products p JOIN latest l USING (product_id)
WHERE p.list_price <> l.history_price
