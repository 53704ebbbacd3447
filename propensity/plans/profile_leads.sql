-- Column profile of leads: count, mean, sample deviation, min and max.
SELECT 'user_id' AS column_name, count(user_id) AS value_count, avg(user_id) AS mean,
       stddev_samp(user_id) AS stddev, CAST(min(user_id) AS DOUBLE) AS min_num, CAST(max(user_id) AS DOUBLE) AS max_num,
       CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text FROM leads
UNION ALL
SELECT 'gender', count(gender), NULL, NULL, NULL, NULL, min(gender), max(gender) FROM leads
UNION ALL
SELECT 'age', count(age), avg(age), stddev_samp(age), min(age), max(age), NULL, NULL FROM leads
UNION ALL
SELECT 'estimated_salary', count(estimated_salary), avg(estimated_salary), stddev_samp(estimated_salary),
       min(estimated_salary), max(estimated_salary), NULL, NULL FROM leads
UNION ALL
SELECT 'purchased', count(purchased), avg(purchased), stddev_samp(purchased), min(purchased), max(purchased),
       NULL, NULL FROM leads
