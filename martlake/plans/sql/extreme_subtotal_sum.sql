WITH current_headers AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) AS rn FROM order_headers)
  WHERE rn = 1)
SELECT CASE WHEN count(*) FILTER (WHERE subtotal IS NULL) = 0
  THEN CAST(max(subtotal) + min(subtotal) AS DECIMAL(20,4)) END AS total FROM current_headers
