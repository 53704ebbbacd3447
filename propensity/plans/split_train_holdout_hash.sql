-- Per customer: hash bucket of the 70/30 split and number of lead rows.
SELECT user_id,
       CAST(CAST(('0x' || substr(md5('5043:' || CAST(user_id AS VARCHAR)), 1, 8)) AS BIGINT) % 10000 AS INTEGER) AS bucket,
       CAST(('0x' || substr(md5('5043:' || CAST(user_id AS VARCHAR)), 1, 8)) AS BIGINT) % 10000 < 7000 AS is_train,
       count(*) AS rows
FROM leads GROUP BY user_id
