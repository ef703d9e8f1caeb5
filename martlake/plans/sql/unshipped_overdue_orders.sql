WITH current_headers AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) AS rn FROM order_headers)
  WHERE rn = 1)
SELECT order_id, customer_id, status, due_date,
  CAST(DATE '2025-01-01' - CAST(due_date AS DATE) AS INTEGER) AS days_overdue
FROM current_headers WHERE status NOT IN (5, 6) AND ship_date IS NULL AND due_date < TIMESTAMP '2025-01-01'
