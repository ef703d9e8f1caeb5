WITH p AS (
  SELECT *, nullif(lower(nfc_normalize(regexp_replace(email, '^\s+|\s+$', '', 'g'))), '') AS e FROM persons),
k AS (SELECT *, COALESCE('e' || e, 'p' || person_id) AS k FROM p),
m AS (
  SELECT k, min(person_id) AS master_id, count(*) AS records, min(e) AS email,
    first(first_name ORDER BY modified_at DESC, person_id) FILTER (first_name IS NOT NULL) AS first_name,
    first(last_name ORDER BY modified_at DESC, person_id) FILTER (last_name IS NOT NULL) AS last_name,
    first(phone ORDER BY modified_at DESC, person_id) FILTER (phone IS NOT NULL) AS phone
  FROM k GROUP BY k),
a AS (SELECT customer_id, person_id
      FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY modified_at DESC) AS rn FROM customer_accounts)
      WHERE rn = 1),
c AS (SELECT k, count(DISTINCT customer_id) AS customers FROM a JOIN k USING (person_id) GROUP BY k)
SELECT master_id, records, first_name, last_name, email, phone, COALESCE(customers, 0) AS customers
FROM m LEFT JOIN c USING (k)
