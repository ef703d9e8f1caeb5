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
order_totals AS (
  SELECT order_id, sum(net) AS net, sum(gross) AS gross, CAST(sum(quantity) AS BIGINT) AS quantity
  FROM current_lines GROUP BY order_id)
, j AS (SELECT t.*, h.order_date FROM order_totals t JOIN current_headers h USING (order_id))
SELECT label, order_id, quantity, CAST(round(net, 2) AS DECIMAL(38,2)) AS total, CAST(order_date AS DATE) AS order_date FROM (
  (SELECT 'first' AS label, * FROM j ORDER BY order_date, order_id LIMIT 1)
  UNION ALL
  (SELECT 'last' AS label, * FROM j ORDER BY order_date DESC, order_id DESC LIMIT 1))
