WITH current_lines AS (
  SELECT order_id, line_no, product_id, quantity, unit_price, discount, modified_at,
         CAST(unit_price * quantity AS DECIMAL(30,4)) AS gross,
         CAST(unit_price * quantity * (1 - COALESCE(discount, 0)) AS DECIMAL(38,8)) AS net
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id, line_no ORDER BY modified_at DESC) AS rn
        FROM order_details)
  WHERE rn = 1),
current_headers AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) AS rn FROM order_headers)
  WHERE rn = 1),
order_totals AS (
  SELECT order_id, sum(net) AS net, sum(gross) AS gross, CAST(sum(quantity) AS BIGINT) AS quantity
  FROM current_lines GROUP BY order_id)
, v AS (SELECT DISTINCT customer_id, modified_at, territory_id FROM customer_accounts),
before AS (SELECT h.order_id, arg_max_null(v.territory_id, v.modified_at) AS territory_id
           FROM current_headers h JOIN v ON v.customer_id = h.customer_id AND v.modified_at <= h.order_date GROUP BY 1),
earliest AS (SELECT customer_id, arg_min_null(territory_id, modified_at) AS territory_id FROM v GROUP BY 1),
placed AS (
  SELECT year(h.order_date) AS year, h.customer_id, t.net,
    CASE WHEN b.order_id IS NOT NULL THEN b.territory_id ELSE e.territory_id END AS territory_id
  FROM current_headers h LEFT JOIN before b USING (order_id) LEFT JOIN earliest e ON e.customer_id = h.customer_id
    LEFT JOIN order_totals t ON t.order_id = h.order_id)
SELECT CAST(year AS INTEGER) AS year,
  CASE grouping(region, country, p.territory_id) WHEN 7 THEN 'total' WHEN 3 THEN 'region' WHEN 1 THEN 'country' ELSE 'territory' END AS level,
  region, country, p.territory_id AS territory_id, s.name AS territory, count(*) AS orders,
  count(DISTINCT customer_id) AS customers, CAST(COALESCE(sum(net), 0) AS DECIMAL(38,8)) AS net
FROM placed p LEFT JOIN territories s ON s.territory_id = p.territory_id
GROUP BY GROUPING SETS ((year), (year, region), (year, region, country), (year, region, country, p.territory_id, s.name))
