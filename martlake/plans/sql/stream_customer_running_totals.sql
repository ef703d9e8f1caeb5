WITH current_headers AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) AS rn FROM order_headers)
  WHERE rn = 1)
SELECT customer_id, CAST(count(*) AS BIGINT) AS orders, max(order_date) AS last_order FROM current_headers GROUP BY 1
