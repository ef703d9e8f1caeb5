WITH current_accounts AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY modified_at DESC) AS rn
        FROM customer_accounts)
  WHERE rn = 1)
, bounds AS (SELECT min(customer_id) FILTER (WHERE person_id IS NOT NULL) AS s
             FROM current_accounts),
steps AS (SELECT CAST(range + 1 AS INTEGER) AS step, (SELECT s FROM bounds) + range AS customer_id
          FROM range(10)),
named AS (SELECT a.customer_id, p.first_name || ' ' || p.last_name AS full_name
          FROM current_accounts a JOIN persons p USING (person_id)),
walk AS (SELECT s.step, s.customer_id, n.full_name, n.customer_id IS NOT NULL AS known
         FROM steps s LEFT JOIN named n USING (customer_id)),
src AS (SELECT step, customer_id,
          max(CASE WHEN known THEN step END) OVER (ORDER BY step ROWS UNBOUNDED PRECEDING) AS from_step
        FROM walk)
SELECT src.step, src.customer_id, w.full_name
FROM src LEFT JOIN walk w ON w.step = src.from_step
