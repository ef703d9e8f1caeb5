WITH s AS (SELECT DISTINCT * FROM staff),
n AS (SELECT employee_id, count(*) AS versions FROM s GROUP BY 1)
SELECT s.employee_id, s.first_name, s.last_name, s.gender, s.birth_date, s.hire_date, s.department_id, s.position_id, s.manager_id, s.salary, s.allowance FROM s JOIN n USING (employee_id)
WHERE n.versions = 1
  AND (s.department_id IS NULL OR s.department_id IN (SELECT department_id FROM departments))
  AND (s.position_id IS NULL OR s.position_id IN (SELECT position_id FROM positions))
  AND (s.manager_id IS NULL OR s.manager_id IN (SELECT employee_id FROM staff))
  AND COALESCE(length(s.first_name), 0) <= 20 AND COALESCE(length(s.last_name), 0) <= 25
  AND COALESCE(abs(s.salary), 0) < 100000 AND COALESCE(abs(s.allowance), 0) < 100000
