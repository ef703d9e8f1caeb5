WITH current_headers AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) AS rn FROM order_headers)
  WHERE rn = 1)
, g AS (SELECT customer_id,
  CAST(order_date AS DATE) - CAST(lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS DATE) AS gap
  FROM current_headers)
SELECT customer_id, CAST(count(*) AS BIGINT) AS orders, avg(gap) AS mean_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY customer_id HAVING count(*) >= 2
