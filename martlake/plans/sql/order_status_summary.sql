WITH current_headers AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) AS rn FROM order_headers)
  WHERE rn = 1)
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month, status,
  CAST(count(*) AS BIGINT) AS orders, CAST(sum(subtotal) AS DECIMAL(29,4)) AS subtotal
FROM current_headers GROUP BY 1, 2, 3
