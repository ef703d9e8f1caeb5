WITH v AS (SELECT DISTINCT product_id, start_date, list_price FROM price_history),
o AS (SELECT *, lag(list_price) OVER (PARTITION BY product_id ORDER BY start_date, list_price) AS previous_price FROM v)
SELECT product_id, start_date, list_price, previous_price,
  CASE WHEN previous_price = 0 THEN NULL ELSE CAST(list_price AS DOUBLE) / CAST(previous_price AS DOUBLE) - 1 END AS change_ratio
FROM o WHERE previous_price IS NOT NULL
