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
SELECT h.customer_id, CAST(count(*) AS BIGINT) AS order_count, min(h.order_date) AS first_order,
  max(h.order_date) AS last_order, CAST(COALESCE(sum(t.net), 0) AS DECIMAL(38,8)) AS net_total
FROM current_headers h LEFT JOIN order_totals t USING (order_id) GROUP BY h.customer_id
