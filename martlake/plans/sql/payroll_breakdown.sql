WITH s AS (SELECT DISTINCT * FROM staff)
SELECT employee_id, first_name || ' ' || last_name AS full_name,
  CAST(round(salary / 23, 2) AS DECIMAL(20,2)) AS daily,
  CAST(round(salary * 5 / 23, 2) AS DECIMAL(20,2)) AS weekly,
  CAST(salary AS DECIMAL(20,2)) AS monthly,
  CAST(salary * 12 AS DECIMAL(20,2)) AS annual
FROM s
