WITH s AS (SELECT DISTINCT * FROM staff)
SELECT s.employee_id, s.position_id, s.salary, p.pay_min, p.pay_max,
  CASE WHEN s.salary < p.pay_min THEN 'below' ELSE 'above' END AS direction
FROM s JOIN positions p ON s.position_id = p.position_id
WHERE s.salary < p.pay_min OR (p.pay_max IS NOT NULL AND s.salary > p.pay_max)
