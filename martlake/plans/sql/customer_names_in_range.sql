WITH current_accounts AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY modified_at DESC) AS rn
        FROM customer_accounts)
  WHERE rn = 1)
SELECT a.customer_id, CAST(a.customer_id AS VARCHAR) || ' ' || p.first_name || ' ' || p.last_name AS label
FROM current_accounts a JOIN persons p USING (person_id)
WHERE a.customer_id < (SELECT min(customer_id) + 20 FROM current_accounts)
