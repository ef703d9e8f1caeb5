WITH current_headers AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) AS rn FROM order_headers)
  WHERE rn = 1)
SELECT shipper_id, CAST(year(order_date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS shipped_orders,
  avg(CAST(ship_date AS DATE) - CAST(order_date AS DATE)) AS mean_days,
  CAST(max(CAST(ship_date AS DATE) - CAST(order_date AS DATE)) AS INTEGER) AS max_days,
  CAST(count(*) FILTER (WHERE ship_date > due_date) AS BIGINT) AS late_orders,
  CAST(count(*) FILTER (WHERE ship_date > due_date) AS DOUBLE) / count(*) AS late_share
FROM current_headers WHERE ship_date IS NOT NULL AND shipper_id IS NOT NULL GROUP BY 1, 2
