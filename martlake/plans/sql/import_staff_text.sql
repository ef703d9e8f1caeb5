WITH t AS (
  SELECT line_id, nullif(trim(employee_id), '') AS e, nullif(trim(first_name), '') AS f, nullif(trim(last_name), '') AS l,
    nullif(trim(department_id), '') AS d, nullif(trim(position_id), '') AS p, nullif(trim(hire_date), '') AS h,
    nullif(trim(salary), '') AS s, nullif(trim(allowance), '') AS a
  FROM staff_text),
c AS (
  SELECT *, CASE
    WHEN e IS NULL OR NOT (regexp_full_match(e, '[0-9]+') AND TRY_CAST(e AS BIGINT) IS NOT NULL)
      OR (d IS NOT NULL AND NOT (regexp_full_match(d, '[0-9]+') AND TRY_CAST(d AS BIGINT) IS NOT NULL))
      OR (p IS NOT NULL AND NOT (regexp_full_match(p, '[0-9]+') AND TRY_CAST(p AS BIGINT) IS NOT NULL)) THEN 'bad_id'
    WHEN h IS NOT NULL AND NOT (regexp_full_match(h, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(h AS DATE) IS NOT NULL) THEN 'bad_date'
    WHEN NOT COALESCE(regexp_full_match(s, '-?[0-9]+([.][0-9]+)?'), true)
      OR NOT COALESCE(regexp_full_match(a, '-?[0-9]+([.][0-9]+)?'), true) THEN 'bad_amount'
    WHEN (s IS NOT NULL AND TRY_CAST(s AS DECIMAL(7,2)) IS NULL)
      OR (a IS NOT NULL AND TRY_CAST(a AS DECIMAL(7,2)) IS NULL) THEN 'out_of_range'
    WHEN length(f) > 20 OR length(l) > 25 THEN 'too_long' END AS r
  FROM t),
k AS (
  SELECT *, CASE WHEN r IS NULL AND row_number() OVER (PARTITION BY r, TRY_CAST(e AS BIGINT) ORDER BY line_id) > 1
                 THEN 'repeated_id' ELSE r END AS reason
  FROM c)
SELECT line_id, CASE WHEN reason IS NULL THEN TRY_CAST(e AS BIGINT) END AS employee_id,
  CASE WHEN reason IS NULL THEN f END AS first_name, CASE WHEN reason IS NULL THEN l END AS last_name,
  CASE WHEN reason IS NULL THEN TRY_CAST(d AS BIGINT) END AS department_id,
  CASE WHEN reason IS NULL THEN TRY_CAST(p AS BIGINT) END AS position_id,
  CASE WHEN reason IS NULL THEN TRY_CAST(h AS DATE) END AS hire_date,
  CASE WHEN reason IS NULL THEN TRY_CAST(s AS DECIMAL(7,2)) END AS salary,
  CASE WHEN reason IS NULL THEN TRY_CAST(a AS DECIMAL(7,2)) END AS allowance, reason
FROM k
