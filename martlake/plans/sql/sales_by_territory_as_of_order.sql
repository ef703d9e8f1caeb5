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
, v AS (SELECT DISTINCT customer_id, modified_at, territory_id FROM customer_accounts),
pick AS (
  SELECT h.order_id, h.order_date,
    CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.customer_id = h.customer_id AND v.modified_at <= h.order_date)
         THEN (SELECT v.territory_id FROM v WHERE v.customer_id = h.customer_id AND v.modified_at <= h.order_date
               ORDER BY v.modified_at DESC LIMIT 1)
         ELSE (SELECT v.territory_id FROM v WHERE v.customer_id = h.customer_id ORDER BY v.modified_at LIMIT 1)
    END AS territory_id,
    EXISTS (SELECT 1 FROM v WHERE v.customer_id = h.customer_id) AS known,
    EXISTS (SELECT 1 FROM v WHERE v.customer_id = h.customer_id AND v.modified_at <= h.order_date) AS has_before
  FROM current_headers h)
SELECT territory_id, CAST(year(order_date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS orders,
  CAST(round(COALESCE(sum(t.net), 0), 2) AS DECIMAL(38,2)) AS net
FROM pick LEFT JOIN order_totals t USING (order_id) WHERE known GROUP BY 1, 2
