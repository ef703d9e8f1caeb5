WITH current_headers AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) AS rn FROM order_headers)
  WHERE rn = 1)
SELECT customer_id, CAST(sum(freight) AS DECIMAL(29,4)) AS total_freight FROM current_headers
WHERE order_date >= TIMESTAMP '2023-01-01' AND order_date < TIMESTAMP '2024-01-01' GROUP BY customer_id
