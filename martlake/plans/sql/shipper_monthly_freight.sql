WITH current_headers AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) AS rn FROM order_headers)
  WHERE rn = 1)
SELECT shipper_id, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
  CAST(count(*) AS BIGINT) AS orders, CAST(sum(freight) AS DECIMAL(29,4)) AS freight
FROM current_headers WHERE shipper_id IS NOT NULL GROUP BY 1, 2, 3
