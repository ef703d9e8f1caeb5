WITH current_lines AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id, line_no ORDER BY modified_at DESC) AS rn
        FROM order_details)
  WHERE rn = 1), r AS (
  SELECT order_id, line_no, modified_at,
    CASE WHEN order_id NOT IN (SELECT order_id FROM order_headers) THEN 'unknown_order'
         WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
         WHEN quantity <= 0 THEN 'bad_quantity'
         WHEN unit_price IS NULL THEN 'missing_price' END AS reason
  FROM current_lines)
SELECT * FROM r WHERE reason IS NOT NULL
