WITH sub AS (
  SELECT subcategory_id FROM products WHERE subcategory_id IS NOT NULL
  GROUP BY subcategory_id ORDER BY count(*) DESC, subcategory_id LIMIT 1)
SELECT name, list_price FROM (SELECT DISTINCT name, list_price FROM products WHERE subcategory_id = (SELECT subcategory_id FROM sub))
ORDER BY list_price DESC, name LIMIT 10
