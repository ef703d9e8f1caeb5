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
current_accounts AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY modified_at DESC) AS rn
        FROM customer_accounts)
  WHERE rn = 1)
SELECT c.city, CAST(year(h.order_date) AS INTEGER) AS year, CAST(count(DISTINCT a.store_id) AS BIGINT) AS stores,
  CAST(round(sum(l.net), 2) AS DECIMAL(38,2)) AS net
FROM current_headers h LEFT JOIN current_lines l USING (order_id) JOIN current_accounts a USING (customer_id)
JOIN companies c ON c.company_id = a.store_id AND c.kind = 'store'
GROUP BY 1, 2
