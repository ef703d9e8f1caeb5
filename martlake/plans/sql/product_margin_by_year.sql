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
SELECT l.product_id, CAST(year(h.order_date) AS INTEGER) AS year,
  CAST(sum(l.net) AS DECIMAL(38,8)) AS net, CAST(sum(p.standard_cost * l.quantity) AS DECIMAL(38,4)) AS cost,
  CAST(sum(l.net) - sum(p.standard_cost * l.quantity) AS DECIMAL(38,8)) AS margin
FROM current_lines l JOIN current_headers h USING (order_id) JOIN products p ON p.product_id = l.product_id
GROUP BY 1, 2
