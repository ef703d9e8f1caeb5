WITH current_headers AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) AS rn FROM order_headers)
  WHERE rn = 1),
current_accounts AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY modified_at DESC) AS rn
        FROM customer_accounts)
  WHERE rn = 1)
, per AS (
  SELECT a.customer_id, c.name AS store_name, CAST(count(*) AS BIGINT) AS order_count
  FROM current_headers h JOIN current_accounts a USING (customer_id)
  JOIN companies c ON c.company_id = a.store_id AND c.kind = 'store'
  GROUP BY a.customer_id, c.name)
SELECT * FROM per WHERE order_count = (SELECT max(order_count) FROM per)
