SELECT DISTINCT 'departments' AS table_name, 'name' AS column_name, CAST(department_id AS BIGINT) AS row_key, CAST(length(name) AS INTEGER) AS char_length, 30 AS width FROM departments WHERE length(name) > 30
UNION
SELECT DISTINCT 'departments' AS table_name, 'address' AS column_name, CAST(department_id AS BIGINT) AS row_key, CAST(length(address) AS INTEGER) AS char_length, 50 AS width FROM departments WHERE length(address) > 50
UNION
SELECT DISTINCT 'positions' AS table_name, 'title' AS column_name, CAST(position_id AS BIGINT) AS row_key, CAST(length(title) AS INTEGER) AS char_length, 25 AS width FROM positions WHERE length(title) > 25
UNION
SELECT DISTINCT 'staff' AS table_name, 'first_name' AS column_name, CAST(employee_id AS BIGINT) AS row_key, CAST(length(first_name) AS INTEGER) AS char_length, 20 AS width FROM staff WHERE length(first_name) > 20
UNION
SELECT DISTINCT 'staff' AS table_name, 'last_name' AS column_name, CAST(employee_id AS BIGINT) AS row_key, CAST(length(last_name) AS INTEGER) AS char_length, 25 AS width FROM staff WHERE length(last_name) > 25
UNION
SELECT DISTINCT 'companies' AS table_name, 'name' AS column_name, CAST(company_id AS BIGINT) AS row_key, CAST(length(name) AS INTEGER) AS char_length, 50 AS width FROM companies WHERE length(name) > 50
UNION
SELECT DISTINCT 'companies' AS table_name, 'phone' AS column_name, CAST(company_id AS BIGINT) AS row_key, CAST(length(phone) AS INTEGER) AS char_length, 25 AS width FROM companies WHERE length(phone) > 25
UNION
SELECT DISTINCT 'products' AS table_name, 'name' AS column_name, CAST(product_id AS BIGINT) AS row_key, CAST(length(name) AS INTEGER) AS char_length, 50 AS width FROM products WHERE length(name) > 50
UNION
SELECT DISTINCT 'product_categories' AS table_name, 'name' AS column_name, CAST(category_id AS BIGINT) AS row_key, CAST(length(name) AS INTEGER) AS char_length, 50 AS width FROM product_categories WHERE length(name) > 50
UNION
SELECT DISTINCT 'product_subcategories' AS table_name, 'name' AS column_name, CAST(subcategory_id AS BIGINT) AS row_key, CAST(length(name) AS INTEGER) AS char_length, 50 AS width FROM product_subcategories WHERE length(name) > 50
UNION
SELECT DISTINCT 'persons' AS table_name, 'first_name' AS column_name, CAST(person_id AS BIGINT) AS row_key, CAST(length(first_name) AS INTEGER) AS char_length, 50 AS width FROM persons WHERE length(first_name) > 50
UNION
SELECT DISTINCT 'persons' AS table_name, 'last_name' AS column_name, CAST(person_id AS BIGINT) AS row_key, CAST(length(last_name) AS INTEGER) AS char_length, 50 AS width FROM persons WHERE length(last_name) > 50
UNION
SELECT DISTINCT 'persons' AS table_name, 'email' AS column_name, CAST(person_id AS BIGINT) AS row_key, CAST(length(email) AS INTEGER) AS char_length, 50 AS width FROM persons WHERE length(email) > 50
UNION
SELECT DISTINCT 'persons' AS table_name, 'phone' AS column_name, CAST(person_id AS BIGINT) AS row_key, CAST(length(phone) AS INTEGER) AS char_length, 25 AS width FROM persons WHERE length(phone) > 25
UNION
SELECT DISTINCT 'order_headers' AS table_name, 'purchase_order_number' AS column_name, CAST(order_id AS BIGINT) AS row_key, CAST(length(purchase_order_number) AS INTEGER) AS char_length, 25 AS width FROM order_headers WHERE length(purchase_order_number) > 25
UNION
SELECT DISTINCT 'order_headers' AS table_name, 'comment' AS column_name, CAST(order_id AS BIGINT) AS row_key, CAST(length(comment) AS INTEGER) AS char_length, 128 AS width FROM order_headers WHERE length(comment) > 128
UNION
SELECT DISTINCT 'order_details' AS table_name, 'carrier_tracking_number' AS column_name, CAST(order_id AS BIGINT) AS row_key, CAST(length(carrier_tracking_number) AS INTEGER) AS char_length, 25 AS width FROM order_details WHERE length(carrier_tracking_number) > 25
