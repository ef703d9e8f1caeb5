WITH n AS (SELECT name FROM products ORDER BY product_id LIMIT 1)
SELECT p.product_id, p.supplier_id, c.name AS company_name, c.address || ' / ' || c.city AS address_city, c.phone
FROM products p JOIN companies c ON c.company_id = p.supplier_id AND c.kind = 'supplier'
WHERE lower(trim(p.name)) = lower(trim((SELECT name FROM n)))
