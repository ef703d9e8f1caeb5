WITH l AS (
    SELECT DISTINCT order_id, line_no, modified_at, modified_at + INTERVAL 24 HOURS AS deadline FROM order_details
), h AS (
    SELECT order_id, min(loaded_at) AS first FROM order_headers GROUP BY order_id
)
SELECT order_id, line_no, modified_at, deadline
FROM l LEFT JOIN h USING (order_id)
WHERE (first IS NULL OR first > deadline)
  AND deadline < least((SELECT max(modified_at) FROM order_details), (SELECT max(loaded_at) FROM order_headers))
