WITH current_headers AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) AS rn FROM order_headers)
  WHERE rn = 1)
, m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m FROM current_headers),
c AS (SELECT customer_id, min(m) AS cohort_month FROM m GROUP BY 1),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, m.m) AS INTEGER) AS months_since,
  CAST(count(*) AS BIGINT) AS active_customers, CAST(any_value(sz.cohort_size) AS BIGINT) AS cohort_size
FROM m JOIN c USING (customer_id) JOIN sz USING (cohort_month) GROUP BY 1, 2
