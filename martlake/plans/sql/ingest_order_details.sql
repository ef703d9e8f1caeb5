WITH current_lines AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id, line_no ORDER BY modified_at DESC) AS rn
        FROM order_details)
  WHERE rn = 1)
SELECT order_id, line_no, product_id, quantity, unit_price, CAST(COALESCE(discount, 0) AS DECIMAL(5,4)) AS discount,
  CAST(unit_price * quantity * (1 - COALESCE(discount, 0)) AS DECIMAL(38,8)) AS net, modified_at
FROM current_lines
WHERE order_id IN (SELECT order_id FROM order_headers) AND product_id IN (SELECT product_id FROM products)
  AND quantity > 0 AND unit_price IS NOT NULL
