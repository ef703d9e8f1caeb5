WITH current_accounts AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY modified_at DESC) AS rn
        FROM customer_accounts)
  WHERE rn = 1)
SELECT customer_id, person_id, store_id, account_number, territory_id, modified_at FROM current_accounts
