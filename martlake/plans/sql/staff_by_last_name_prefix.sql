WITH s AS (SELECT DISTINCT * FROM staff)
SELECT employee_id, first_name || ' ' || last_name AS full_name
FROM s WHERE starts_with(lower(last_name), lower('M'))
