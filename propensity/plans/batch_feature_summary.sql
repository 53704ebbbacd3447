-- Per batch: rows, distinct requests, nulls, means, unknown genders and walk-ins.
WITH listed AS (SELECT value FROM category_codes WHERE model_id = 'lr_2class_v2' AND column_name = 'gender')
SELECT batch_id, count(*) AS rows, count(DISTINCT request_id) AS distinct_requests,
       count(*) - count(age) AS null_age, count(*) - count(estimated_salary) AS null_salary,
       avg(age) AS mean_age, avg(estimated_salary) AS mean_salary,
       CAST(sum(CASE WHEN gender IS NULL OR gender NOT IN (SELECT value FROM listed) THEN 1 ELSE 0 END) AS BIGINT) AS unknown_gender,
       CAST(sum(CASE WHEN user_id = 10000000001 THEN 1 ELSE 0 END) AS BIGINT) AS walk_in_rows
FROM score_requests GROUP BY batch_id
