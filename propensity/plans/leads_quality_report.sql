-- Per lead column: nulls and distinct values; exact and key repeats of the table.
WITH per_column AS (
SELECT 'user_id' AS column_name, count(*) AS rows, count(*) - count(user_id) AS nulls, count(DISTINCT user_id) AS distinct_values FROM leads
UNION ALL
SELECT 'gender' AS column_name, count(*) AS rows, count(*) - count(gender) AS nulls, count(DISTINCT gender) AS distinct_values FROM leads
UNION ALL
SELECT 'age' AS column_name, count(*) AS rows, count(*) - count(age) AS nulls, count(DISTINCT age) AS distinct_values FROM leads
UNION ALL
SELECT 'estimated_salary' AS column_name, count(*) AS rows, count(*) - count(estimated_salary) AS nulls, count(DISTINCT estimated_salary) AS distinct_values FROM leads
UNION ALL
SELECT 'purchased' AS column_name, count(*) AS rows, count(*) - count(purchased) AS nulls, count(DISTINCT purchased) AS distinct_values FROM leads
UNION ALL
SELECT 'dealer_code' AS column_name, count(*) AS rows, count(*) - count(dealer_code) AS nulls, count(DISTINCT dealer_code) AS distinct_values FROM leads
UNION ALL
SELECT 'source' AS column_name, count(*) AS rows, count(*) - count(source) AS nulls, count(DISTINCT source) AS distinct_values FROM leads
UNION ALL
SELECT 'captured_at' AS column_name, count(*) AS rows, count(*) - count(captured_at) AS nulls, count(DISTINCT captured_at) AS distinct_values FROM leads
UNION ALL
SELECT 'notes' AS column_name, count(*) AS rows, count(*) - count(notes) AS nulls, count(DISTINCT notes) AS distinct_values FROM leads),
repeats AS (SELECT (SELECT count(*) FROM leads) - (SELECT count(*) FROM (SELECT DISTINCT * FROM leads)) AS exact_repeat_rows,
                   (SELECT count(*) FROM leads) - (SELECT count(DISTINCT user_id) FROM leads) AS repeated_key_rows)
SELECT column_name, rows, nulls, distinct_values, exact_repeat_rows, repeated_key_rows FROM per_column CROSS JOIN repeats
