SELECT c.category_id, c.name AS category, CAST(count(*) AS BIGINT) AS product_count
FROM products p LEFT JOIN product_subcategories sc ON sc.subcategory_id = p.subcategory_id
LEFT JOIN product_categories c ON c.category_id = sc.category_id
GROUP BY 1, 2
