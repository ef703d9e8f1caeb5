WITH current_headers AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) AS rn FROM order_headers)
  WHERE rn = 1)
SELECT order_id, order_date, customer_id, status FROM current_headers
WHERE order_id NOT IN (SELECT order_id FROM order_details)
