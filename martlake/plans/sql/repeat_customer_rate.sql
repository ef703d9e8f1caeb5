WITH current_headers AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) AS rn FROM order_headers)
  WHERE rn = 1)
, per AS (SELECT CAST(year(order_date) AS INTEGER) AS year, customer_id, count(*) AS n FROM current_headers GROUP BY 1, 2)
SELECT year, CAST(count(*) AS BIGINT) AS customers, CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeat_customers,
  CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / count(*) AS repeat_share
FROM per GROUP BY year
