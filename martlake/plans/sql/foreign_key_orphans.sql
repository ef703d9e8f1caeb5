SELECT 'staff' AS child_table, 'department_id' AS child_column, CAST(department_id AS BIGINT) AS value, CAST(count(*) AS BIGINT) AS row_count FROM staff WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM departments WHERE department_id IS NOT NULL) GROUP BY department_id
UNION ALL
SELECT 'staff' AS child_table, 'position_id' AS child_column, CAST(position_id AS BIGINT) AS value, CAST(count(*) AS BIGINT) AS row_count FROM staff WHERE position_id IS NOT NULL AND position_id NOT IN (SELECT position_id FROM positions WHERE position_id IS NOT NULL) GROUP BY position_id
UNION ALL
SELECT 'staff' AS child_table, 'manager_id' AS child_column, CAST(manager_id AS BIGINT) AS value, CAST(count(*) AS BIGINT) AS row_count FROM staff WHERE manager_id IS NOT NULL AND manager_id NOT IN (SELECT employee_id FROM staff WHERE employee_id IS NOT NULL) GROUP BY manager_id
UNION ALL
SELECT 'customer_accounts' AS child_table, 'person_id' AS child_column, CAST(person_id AS BIGINT) AS value, CAST(count(*) AS BIGINT) AS row_count FROM customer_accounts WHERE person_id IS NOT NULL AND person_id NOT IN (SELECT person_id FROM persons WHERE person_id IS NOT NULL) GROUP BY person_id
UNION ALL
SELECT 'customer_accounts' AS child_table, 'store_id' AS child_column, CAST(store_id AS BIGINT) AS value, CAST(count(*) AS BIGINT) AS row_count FROM customer_accounts WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT company_id FROM companies WHERE kind = 'store' AND company_id IS NOT NULL) GROUP BY store_id
UNION ALL
SELECT 'products' AS child_table, 'subcategory_id' AS child_column, CAST(subcategory_id AS BIGINT) AS value, CAST(count(*) AS BIGINT) AS row_count FROM products WHERE subcategory_id IS NOT NULL AND subcategory_id NOT IN (SELECT subcategory_id FROM product_subcategories WHERE subcategory_id IS NOT NULL) GROUP BY subcategory_id
UNION ALL
SELECT 'product_subcategories' AS child_table, 'category_id' AS child_column, CAST(category_id AS BIGINT) AS value, CAST(count(*) AS BIGINT) AS row_count FROM product_subcategories WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM product_categories WHERE category_id IS NOT NULL) GROUP BY category_id
UNION ALL
SELECT 'products' AS child_table, 'supplier_id' AS child_column, CAST(supplier_id AS BIGINT) AS value, CAST(count(*) AS BIGINT) AS row_count FROM products WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT company_id FROM companies WHERE kind = 'supplier' AND company_id IS NOT NULL) GROUP BY supplier_id
UNION ALL
SELECT 'price_history' AS child_table, 'product_id' AS child_column, CAST(product_id AS BIGINT) AS value, CAST(count(*) AS BIGINT) AS row_count FROM price_history WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) GROUP BY product_id
UNION ALL
SELECT 'order_headers' AS child_table, 'customer_id' AS child_column, CAST(customer_id AS BIGINT) AS value, CAST(count(*) AS BIGINT) AS row_count FROM order_headers WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_accounts WHERE customer_id IS NOT NULL) GROUP BY customer_id
UNION ALL
SELECT 'order_headers' AS child_table, 'salesperson_id' AS child_column, CAST(salesperson_id AS BIGINT) AS value, CAST(count(*) AS BIGINT) AS row_count FROM order_headers WHERE salesperson_id IS NOT NULL AND salesperson_id NOT IN (SELECT employee_id FROM staff WHERE employee_id IS NOT NULL) GROUP BY salesperson_id
UNION ALL
SELECT 'order_headers' AS child_table, 'shipper_id' AS child_column, CAST(shipper_id AS BIGINT) AS value, CAST(count(*) AS BIGINT) AS row_count FROM order_headers WHERE shipper_id IS NOT NULL AND shipper_id NOT IN (SELECT company_id FROM companies WHERE kind = 'shipper' AND company_id IS NOT NULL) GROUP BY shipper_id
UNION ALL
SELECT 'order_details' AS child_table, 'order_id' AS child_column, CAST(order_id AS BIGINT) AS value, CAST(count(*) AS BIGINT) AS row_count FROM order_details WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL) GROUP BY order_id
UNION ALL
SELECT 'order_details' AS child_table, 'product_id' AS child_column, CAST(product_id AS BIGINT) AS value, CAST(count(*) AS BIGINT) AS row_count FROM order_details WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) GROUP BY product_id
