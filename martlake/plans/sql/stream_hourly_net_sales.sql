WITH current_lines AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id, line_no ORDER BY modified_at DESC) AS rn
        FROM order_details)
  WHERE rn = 1), current_headers AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) AS rn FROM order_headers)
  WHERE rn = 1)
SELECT date_trunc('hour', h.order_date) AS hour, CAST(count(*) AS BIGINT) AS lines,
  CAST(sum(l.unit_price * l.quantity * (1 - COALESCE(l.discount, 0))) AS DECIMAL(38,8)) AS net
FROM current_lines l JOIN current_headers h USING (order_id) GROUP BY 1
