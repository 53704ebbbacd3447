-- Per batch and gender value: training code, code of a dictionary refitted on the batch.
WITH train AS (SELECT * FROM leads WHERE age IS NOT NULL AND estimated_salary IS NOT NULL AND purchased IS NOT NULL
                 AND CAST(('0x' || substr(md5('5043:' || CAST(user_id AS VARCHAR)), 1, 8)) AS BIGINT) % 10000 < 7000),
dict AS (SELECT gender AS value, CAST(row_number() OVER (ORDER BY count(*) DESC, gender) - 1 AS DOUBLE) AS code
         FROM train WHERE gender IS NOT NULL GROUP BY gender),
k AS (SELECT CAST(count(*) AS DOUBLE) AS k FROM dict),
batch_counts AS (SELECT batch_id, gender, count(*) AS rows FROM score_requests WHERE gender IS NOT NULL
                 GROUP BY batch_id, gender),
batch_dict AS (SELECT batch_id, gender,
                      CAST(row_number() OVER (PARTITION BY batch_id ORDER BY rows DESC, gender) - 1 AS DOUBLE) AS batch_code
               FROM batch_counts),
batch_k AS (SELECT batch_id, CAST(count(*) AS DOUBLE) AS k FROM batch_dict GROUP BY batch_id)
SELECT b.batch_id, b.gender, coalesce(d.code, k.k) AS train_code, b.batch_code,
       coalesce(d.code, k.k) <> b.batch_code AS changed
FROM batch_dict b LEFT JOIN dict d ON b.gender = d.value CROSS JOIN k
