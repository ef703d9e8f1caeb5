SELECT 'departments' AS table_name, COALESCE(CAST(department_id AS VARCHAR), 'NULL') AS key_value, CASE WHEN department_id IS NULL THEN 'null' ELSE 'duplicate' END AS reason, CAST(count(*) AS BIGINT) AS row_count FROM departments GROUP BY department_id HAVING department_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'positions' AS table_name, COALESCE(CAST(position_id AS VARCHAR), 'NULL') AS key_value, CASE WHEN position_id IS NULL THEN 'null' ELSE 'duplicate' END AS reason, CAST(count(*) AS BIGINT) AS row_count FROM positions GROUP BY position_id HAVING position_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'companies' AS table_name, COALESCE(CAST(company_id AS VARCHAR), 'NULL') AS key_value, CASE WHEN company_id IS NULL THEN 'null' ELSE 'duplicate' END AS reason, CAST(count(*) AS BIGINT) AS row_count FROM companies GROUP BY company_id HAVING company_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'product_categories' AS table_name, COALESCE(CAST(category_id AS VARCHAR), 'NULL') AS key_value, CASE WHEN category_id IS NULL THEN 'null' ELSE 'duplicate' END AS reason, CAST(count(*) AS BIGINT) AS row_count FROM product_categories GROUP BY category_id HAVING category_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'product_subcategories' AS table_name, COALESCE(CAST(subcategory_id AS VARCHAR), 'NULL') AS key_value, CASE WHEN subcategory_id IS NULL THEN 'null' ELSE 'duplicate' END AS reason, CAST(count(*) AS BIGINT) AS row_count FROM product_subcategories GROUP BY subcategory_id HAVING subcategory_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'products' AS table_name, COALESCE(CAST(product_id AS VARCHAR), 'NULL') AS key_value, CASE WHEN product_id IS NULL THEN 'null' ELSE 'duplicate' END AS reason, CAST(count(*) AS BIGINT) AS row_count FROM products GROUP BY product_id HAVING product_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'price_history' AS table_name, COALESCE(CAST(product_id AS VARCHAR), 'NULL') || '|' || COALESCE(strftime(start_date, '%Y-%m-%d %H:%M:%S'), 'NULL') AS key_value, CASE WHEN product_id IS NULL OR start_date IS NULL THEN 'null' ELSE 'duplicate' END AS reason, CAST(count(*) AS BIGINT) AS row_count FROM price_history GROUP BY product_id, start_date HAVING product_id IS NULL OR start_date IS NULL OR count(*) > 1
UNION ALL
SELECT 'staff' AS table_name, COALESCE(CAST(employee_id AS VARCHAR), 'NULL') AS key_value, CASE WHEN employee_id IS NULL THEN 'null' ELSE 'duplicate' END AS reason, CAST(count(*) AS BIGINT) AS row_count FROM staff GROUP BY employee_id HAVING employee_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'persons' AS table_name, COALESCE(CAST(person_id AS VARCHAR), 'NULL') AS key_value, CASE WHEN person_id IS NULL THEN 'null' ELSE 'duplicate' END AS reason, CAST(count(*) AS BIGINT) AS row_count FROM persons GROUP BY person_id HAVING person_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'customer_accounts' AS table_name, COALESCE(CAST(customer_id AS VARCHAR), 'NULL') || '|' || COALESCE(strftime(modified_at, '%Y-%m-%d %H:%M:%S'), 'NULL') AS key_value, CASE WHEN customer_id IS NULL OR modified_at IS NULL THEN 'null' ELSE 'duplicate' END AS reason, CAST(count(*) AS BIGINT) AS row_count FROM customer_accounts GROUP BY customer_id, modified_at HAVING customer_id IS NULL OR modified_at IS NULL OR count(*) > 1
UNION ALL
SELECT 'order_headers' AS table_name, COALESCE(CAST(order_id AS VARCHAR), 'NULL') || '|' || COALESCE(CAST(revision AS VARCHAR), 'NULL') AS key_value, CASE WHEN order_id IS NULL OR revision IS NULL THEN 'null' ELSE 'duplicate' END AS reason, CAST(count(*) AS BIGINT) AS row_count FROM order_headers GROUP BY order_id, revision HAVING order_id IS NULL OR revision IS NULL OR count(*) > 1
UNION ALL
SELECT 'order_details' AS table_name, COALESCE(CAST(order_id AS VARCHAR), 'NULL') || '|' || COALESCE(CAST(line_no AS VARCHAR), 'NULL') AS key_value, CASE WHEN order_id IS NULL OR line_no IS NULL THEN 'null' ELSE 'duplicate' END AS reason, CAST(count(*) AS BIGINT) AS row_count FROM order_details GROUP BY order_id, line_no HAVING order_id IS NULL OR line_no IS NULL OR count(*) > 1
