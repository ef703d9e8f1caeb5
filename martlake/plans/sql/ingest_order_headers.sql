WITH current_headers AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) AS rn FROM order_headers)
  WHERE rn = 1)
SELECT order_id, revision, order_date, due_date, ship_date, status, online_order, purchase_order_number, customer_id, salesperson_id, shipper_id, subtotal, tax_amt, freight, comment, loaded_at FROM current_headers
WHERE customer_id IN (SELECT customer_id FROM customer_accounts)
  AND (shipper_id IS NULL OR shipper_id IN (SELECT company_id FROM companies WHERE kind = 'shipper'))
