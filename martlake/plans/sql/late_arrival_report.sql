WITH f AS (SELECT DISTINCT * FROM order_headers WHERE revision = 0)
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
  CAST(count(*) AS BIGINT) AS orders,
  CAST(count(*) FILTER (WHERE loaded_at - order_date > INTERVAL 7 DAY) AS BIGINT) AS late_orders,
  CAST(count(*) FILTER (WHERE loaded_at - order_date > INTERVAL 7 DAY) AS DOUBLE) / count(*) AS late_share
FROM f GROUP BY 1, 2
