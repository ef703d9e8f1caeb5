WITH current_lines AS (
  SELECT order_id, line_no, product_id, quantity, unit_price, discount, modified_at,
         CAST(unit_price * quantity AS DECIMAL(30,4)) AS gross,
         CAST(unit_price * quantity * (1 - COALESCE(discount, 0)) AS DECIMAL(38,8)) AS net
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id, line_no ORDER BY modified_at DESC) AS rn
        FROM order_details)
  WHERE rn = 1),
current_headers AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) AS rn FROM order_headers)
  WHERE rn = 1),
s AS (SELECT DISTINCT * FROM staff)
SELECT employee_id, full_name, total FROM (
  SELECT s.employee_id, s.first_name || ' ' || s.last_name AS full_name,
         CAST(round(sum(l.net), 2) AS DECIMAL(20,2)) AS total
  FROM current_lines l JOIN current_headers h USING (order_id) JOIN s ON s.employee_id = h.salesperson_id
  GROUP BY s.employee_id, s.first_name, s.last_name)
WHERE total IS NOT NULL ORDER BY total DESC, employee_id LIMIT 1
