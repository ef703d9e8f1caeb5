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
, nets AS (
  SELECT customer_id, CAST(COALESCE(sum(net), 0) AS DECIMAL(38,8)) AS net
  FROM current_headers LEFT JOIN order_totals USING (order_id) GROUP BY 1),
r AS (
  SELECT customer_id, net, rank() OVER (ORDER BY net DESC) AS rank,
    CAST(sum(net) OVER (ORDER BY net DESC RANGE UNBOUNDED PRECEDING) AS DECIMAL(38,8)) AS cumulative_net,
    sum(net) OVER (PARTITION BY net) AS own, sum(net) OVER () AS total
  FROM nets)
SELECT customer_id, net, rank, cumulative_net,
  CASE WHEN net <= 0 THEN 'C' WHEN (cumulative_net - own) * 100 < total * 80 THEN 'A'
       WHEN (cumulative_net - own) * 100 < total * 95 THEN 'B' ELSE 'C' END AS class
FROM r
