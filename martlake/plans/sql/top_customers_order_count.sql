WITH current_headers AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) AS rn FROM order_headers)
  WHERE rn = 1)
SELECT CAST(sum(n) AS BIGINT) AS order_count FROM (
  SELECT count(*) AS n FROM current_headers GROUP BY customer_id ORDER BY n DESC LIMIT 2)
