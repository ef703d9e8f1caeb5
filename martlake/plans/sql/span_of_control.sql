WITH s AS (SELECT DISTINCT * FROM staff)
SELECT manager_id, CAST(count(*) AS BIGINT) AS direct_reports,
  manager_id IN (SELECT employee_id FROM s) AS manager_exists
FROM s WHERE manager_id IS NOT NULL GROUP BY manager_id
