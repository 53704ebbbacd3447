-- Every lead's gender coded by the training dictionary; null and unseen get k.
WITH train AS (SELECT * FROM leads
  WHERE age IS NOT NULL AND estimated_salary IS NOT NULL AND purchased IS NOT NULL
    AND CAST(('0x' || substr(md5('5043:' || CAST(user_id AS VARCHAR)), 1, 8)) AS BIGINT) % 10000 < 7000),
dict AS (SELECT gender AS value, CAST(row_number() OVER (ORDER BY count(*) DESC, gender) - 1 AS DOUBLE) AS code
         FROM train WHERE gender IS NOT NULL GROUP BY gender),
k AS (SELECT CAST(count(*) AS DOUBLE) AS k FROM dict)
SELECT l.user_id, l.captured_at, l.gender, coalesce(d.code, k.k) AS gender_code
FROM leads l LEFT JOIN dict d ON l.gender = d.value CROSS JOIN k
