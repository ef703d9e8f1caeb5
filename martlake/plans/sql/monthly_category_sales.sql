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
SELECT CAST(year(h.order_date) AS INTEGER) AS year, CAST(month(h.order_date) AS INTEGER) AS month, sc.category_id,
  CAST(round(sum(l.net), 2) AS DECIMAL(38,2)) AS net, CAST(sum(l.quantity) AS BIGINT) AS units
FROM current_lines l JOIN current_headers h USING (order_id)
LEFT JOIN products p ON p.product_id = l.product_id
LEFT JOIN product_subcategories sc ON sc.subcategory_id = p.subcategory_id
GROUP BY 1, 2, 3
