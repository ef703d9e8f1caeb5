WITH current_headers AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) AS rn FROM order_headers)
  WHERE rn = 1), d AS (SELECT DISTINCT order_id, line_no, modified_at FROM order_details)
SELECT d.order_id, d.line_no, d.modified_at,
  CAST((epoch_us(d.modified_at) - epoch_us(h.order_date)) // 3600000000 AS BIGINT) AS delay_hours
FROM d JOIN current_headers h USING (order_id)
WHERE epoch_us(d.modified_at) - epoch_us(h.order_date) > 48 * 3600000000
