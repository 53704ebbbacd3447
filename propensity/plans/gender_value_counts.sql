-- Rows per raw gender value, with the frequency rank of non-null values.
WITH counts AS (SELECT gender, count(*) AS rows FROM leads GROUP BY gender)
SELECT gender, rows,
       CASE WHEN gender IS NULL THEN NULL
            ELSE CAST(row_number() OVER (PARTITION BY gender IS NULL ORDER BY rows DESC, gender) - 1 AS INTEGER)
       END AS rank
FROM counts
