WITH s AS (SELECT DISTINCT * FROM staff)
SELECT s.department_id, d.name, CAST(count(*) AS BIGINT) AS headcount,
  CAST(sum(s.salary) AS DECIMAL(17,2)) AS salary_total,
  CAST(CAST((CAST(sum(s.salary) * 100 AS HUGEINT) * 2 + count(s.salary)) // (2 * count(s.salary)) AS DECIMAL(18,0))
       * 0.01 AS DECIMAL(11,2)) AS salary_avg,
  max(s.salary) AS salary_max
FROM s LEFT JOIN departments d ON s.department_id = d.department_id
GROUP BY s.department_id, d.name
