-- Gender dictionary learned on usable training rows, most frequent first.
WITH train AS (SELECT * FROM leads
  WHERE age IS NOT NULL AND estimated_salary IS NOT NULL AND purchased IS NOT NULL
    AND CAST(('0x' || substr(md5('5043:' || CAST(user_id AS VARCHAR)), 1, 8)) AS BIGINT) % 10000 < 7000),
counts AS (SELECT gender, count(*) AS rows FROM train WHERE gender IS NOT NULL GROUP BY gender)
SELECT gender, rows, CAST(row_number() OVER (ORDER BY rows DESC, gender) - 1 AS DOUBLE) AS code FROM counts
