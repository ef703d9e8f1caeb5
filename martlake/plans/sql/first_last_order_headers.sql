WITH current_headers AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) AS rn FROM order_headers)
  WHERE rn = 1)
(SELECT 'first' AS label, order_id, order_date, customer_id, salesperson_id FROM current_headers
 ORDER BY order_date, order_id LIMIT 1)
UNION ALL
(SELECT 'last' AS label, order_id, order_date, customer_id, salesperson_id FROM current_headers
 ORDER BY order_date DESC, order_id DESC LIMIT 1)
