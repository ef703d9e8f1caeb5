WITH current_lines AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id, line_no ORDER BY modified_at DESC) AS rn
        FROM order_details)
  WHERE rn = 1), current_headers AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) AS rn FROM order_headers)
  WHERE rn = 1), current_accounts AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY modified_at DESC) AS rn
        FROM customer_accounts)
  WHERE rn = 1),
lines AS (SELECT * FROM current_lines
  WHERE order_id IN (SELECT order_id FROM order_headers) AND product_id IN (SELECT product_id FROM products)
    AND quantity > 0 AND unit_price IS NOT NULL),
hdr AS (SELECT * FROM current_headers
  WHERE customer_id IN (SELECT customer_id FROM customer_accounts)
    AND (shipper_id IS NULL OR shipper_id IN (SELECT company_id FROM companies WHERE kind = 'shipper')))
SELECT l.order_id, l.line_no, h.order_date, h.customer_id, a.store_id, h.salesperson_id, h.shipper_id, l.product_id,
  p.subcategory_id, sc.category_id, l.quantity, l.unit_price, CAST(COALESCE(l.discount, 0) AS DECIMAL(5,4)) AS discount,
  CAST(l.unit_price * l.quantity AS DECIMAL(30,4)) AS gross,
  CAST(l.unit_price * l.quantity * (1 - COALESCE(l.discount, 0)) AS DECIMAL(38,8)) AS net
FROM lines l JOIN hdr h USING (order_id) LEFT JOIN current_accounts a ON a.customer_id = h.customer_id
LEFT JOIN products p ON p.product_id = l.product_id LEFT JOIN product_subcategories sc ON sc.subcategory_id = p.subcategory_id
