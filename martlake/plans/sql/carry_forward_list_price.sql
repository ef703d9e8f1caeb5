WITH per_day AS (
  SELECT product_id, CAST(start_date AS DATE) AS d, arg_max(list_price, (start_date, list_price)) AS list_price
  FROM price_history GROUP BY 1, 2),
firsts AS (SELECT product_id, min(d) AS d0 FROM per_day GROUP BY 1),
days AS (SELECT f.product_id, CAST(g.day AS DATE) AS day FROM firsts f,
         LATERAL generate_series(CAST(f.d0 AS TIMESTAMP), TIMESTAMP '2024-12-31', INTERVAL 1 DAY) AS g(day))
SELECT days.product_id, days.day, p.list_price
FROM days ASOF LEFT JOIN per_day p ON days.product_id = p.product_id AND days.day >= p.d
