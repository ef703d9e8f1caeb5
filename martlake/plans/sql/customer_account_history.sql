WITH v AS (SELECT DISTINCT * FROM customer_accounts)
SELECT customer_id, person_id, store_id, territory_id, modified_at AS valid_from,
  lead(modified_at) OVER (PARTITION BY customer_id ORDER BY modified_at) AS valid_to,
  lead(modified_at) OVER (PARTITION BY customer_id ORDER BY modified_at) IS NULL AS is_current
FROM v
