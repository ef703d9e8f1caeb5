WITH current_lines AS (
  SELECT order_id, line_no, product_id, quantity, unit_price, discount, modified_at,
         CAST(unit_price * quantity AS DECIMAL(30,4)) AS gross,
         CAST(unit_price * quantity * (1 - COALESCE(discount, 0)) AS DECIMAL(38,8)) AS net
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id, line_no ORDER BY modified_at DESC) AS rn
        FROM order_details)
  WHERE rn = 1),
order_totals AS (
  SELECT order_id, sum(net) AS net, sum(gross) AS gross, CAST(sum(quantity) AS BIGINT) AS quantity
  FROM current_lines GROUP BY order_id)
SELECT CAST(CAST((CAST(sum(gross) * 10000 AS HUGEINT) * 2 + count(gross)) // (2 * count(gross)) AS DECIMAL(38,0))
  * 0.0001 AS DECIMAL(38,4)) AS avg_value FROM order_totals
