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
  WHERE rn = 1)
SELECT company_name, total FROM (
  SELECT c.name AS company_name, CAST(round(sum(l.net), 2) AS DECIMAL(38,2)) AS total
  FROM companies c JOIN current_headers h ON h.shipper_id = c.company_id
  JOIN current_lines l ON l.order_id = h.order_id
  WHERE c.kind = 'shipper' GROUP BY c.name)
WHERE total IS NOT NULL ORDER BY total DESC, company_name LIMIT 1
