WITH current_lines AS (
  SELECT order_id, line_no, product_id, quantity, unit_price, discount, modified_at,
         CAST(unit_price * quantity AS DECIMAL(30,4)) AS gross,
         CAST(unit_price * quantity * (1 - COALESCE(discount, 0)) AS DECIMAL(38,8)) AS net
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id, line_no ORDER BY modified_at DESC) AS rn
        FROM order_details)
  WHERE rn = 1), current_headers AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) AS rn FROM order_headers)
  WHERE rn = 1),
starts AS (SELECT product_id, start_date, max(list_price) AS list_price FROM price_history GROUP BY 1, 2),
priced AS (
  SELECT l.order_id, l.line_no, l.product_id, h.order_date, l.unit_price,
    (SELECT s.list_price FROM starts s WHERE s.product_id = l.product_id AND s.start_date <= h.order_date
     ORDER BY s.start_date DESC LIMIT 1) AS list_price_asof
  FROM current_lines l JOIN current_headers h USING (order_id))
SELECT *, CASE WHEN list_price_asof = 0 THEN NULL
               ELSE CAST(unit_price AS DOUBLE) / CAST(list_price_asof AS DOUBLE) END AS ratio
FROM priced
