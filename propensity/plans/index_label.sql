-- Class codes of purchased, by frequency (ties as text) and by value.
WITH counts AS (SELECT purchased, CAST(purchased AS VARCHAR) AS value, count(*) AS rows
                FROM leads WHERE purchased IS NOT NULL GROUP BY purchased)
SELECT value, rows,
       CAST(row_number() OVER (ORDER BY rows DESC, value) - 1 AS DOUBLE) AS code_by_frequency,
       CAST(row_number() OVER (ORDER BY purchased) - 1 AS DOUBLE) AS code_by_value
FROM counts
