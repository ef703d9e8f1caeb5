WITH current_lines AS (
  SELECT order_id, line_no, product_id, quantity, unit_price, discount, modified_at,
         CAST(unit_price * quantity AS DECIMAL(30,4)) AS gross,
         CAST(unit_price * quantity * (1 - COALESCE(discount, 0)) AS DECIMAL(38,8)) AS net
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id, line_no ORDER BY modified_at DESC) AS rn
        FROM order_details)
  WHERE rn = 1), per AS (
  SELECT c.name AS category, sc.name AS subcategory, CAST(round(sum(l.net), 2) AS DECIMAL(15,2)) AS sales
  FROM current_lines l JOIN products p ON p.product_id = l.product_id
  JOIN product_subcategories sc ON sc.subcategory_id = p.subcategory_id
  JOIN product_categories c ON c.category_id = sc.category_id
  GROUP BY c.name, sc.name)
SELECT category, subcategory, sales, CAST(rank() OVER (PARTITION BY category ORDER BY sales DESC) AS INTEGER) AS rank FROM per
