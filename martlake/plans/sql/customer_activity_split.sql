WITH current_headers AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) AS rn FROM order_headers)
  WHERE rn = 1)
, c AS (SELECT DISTINCT customer_id FROM customer_accounts)
SELECT CAST(count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM current_headers)) AS BIGINT) AS with_orders,
  CAST(count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM current_headers)) AS BIGINT) AS without_orders
FROM c
