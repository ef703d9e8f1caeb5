WITH v AS (SELECT DISTINCT product_id, start_date, end_date FROM price_history),
o AS (SELECT *, lead(start_date) OVER (PARTITION BY product_id ORDER BY start_date) AS next_start_date FROM v)
SELECT * FROM o WHERE end_date IS NOT NULL AND next_start_date IS NOT NULL AND end_date >= next_start_date
