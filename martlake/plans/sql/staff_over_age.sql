WITH s AS (SELECT DISTINCT * FROM staff)
SELECT employee_id, last_name || ' ' || first_name AS name, gender, birth_date, hire_date,
  CAST(2022 - year(birth_date) AS INTEGER) AS age_years
FROM s WHERE 2022 - year(birth_date) > 50
