WITH p AS (SELECT person_id, lower(nfc_normalize(trim(email))) AS e FROM persons WHERE email IS NOT NULL),
q AS (SELECT * FROM p WHERE e <> ''),
g AS (SELECT e, min(person_id) AS group_id, count(*) AS group_size FROM q GROUP BY e HAVING count(*) >= 2)
SELECT q.person_id, g.group_id, CAST(g.group_size AS BIGINT) AS group_size FROM q JOIN g USING (e)
