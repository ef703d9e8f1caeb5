WITH s AS (SELECT DISTINCT * FROM staff)
SELECT employee_id, first_name || ' ' || last_name AS full_name, department_id
FROM s WHERE department_id IN (60, 70)
