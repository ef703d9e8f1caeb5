WITH s AS (SELECT DISTINCT * FROM staff)
SELECT CASE WHEN year(hire_date) < 2009 THEN 'before' WHEN year(hire_date) <= 2012 THEN 'within'
            WHEN year(hire_date) > 2012 THEN 'after' END AS cohort,
  CAST(count(*) AS BIGINT) AS employee_count
FROM s GROUP BY 1
