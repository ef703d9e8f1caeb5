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
, per AS (
  SELECT CAST(year(h.order_date) AS INTEGER) AS year, h.salesperson_id, CAST(count(DISTINCT h.order_id) AS BIGINT) AS orders,
         CAST(round(sum(l.net), 2) AS DECIMAL(38,2)) AS net
  FROM current_lines l JOIN current_headers h USING (order_id) WHERE h.salesperson_id IS NOT NULL GROUP BY 1, 2)
SELECT year, salesperson_id, orders, net, CAST(rank() OVER (PARTITION BY year ORDER BY net DESC) AS INTEGER) AS rank FROM per
