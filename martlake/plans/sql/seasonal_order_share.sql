WITH current_headers AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) AS rn FROM order_headers)
  WHERE rn = 1)
SELECT CAST(count(*) AS BIGINT) AS all_orders,
  CAST(count(*) FILTER (WHERE month(order_date) = 12 AND day(order_date) BETWEEN 1 AND 23) AS BIGINT) AS seasonal_orders,
  CAST(count(*) FILTER (WHERE month(order_date) = 12 AND day(order_date) BETWEEN 1 AND 23) * 100 // count(*) AS BIGINT) AS pct
FROM current_headers
