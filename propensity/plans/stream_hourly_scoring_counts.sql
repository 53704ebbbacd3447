-- Per hour of request time and dealer: requests, scored requests and predicted buyers.
WITH per_request AS (
  SELECT *, row_number() OVER (PARTITION BY hour_start, dealer_code, request_id
                               ORDER BY received_at DESC, batch_id DESC, user_id DESC NULLS LAST,
                                        gender DESC NULLS LAST, age DESC NULLS LAST,
                                        estimated_salary DESC NULLS LAST) AS rn
  FROM (SELECT *, make_timestamp(CAST(floor(epoch_us(requested_at) / 3600000000) AS BIGINT) * 3600000000) AS hour_start
        FROM score_requests)),
chosen AS (SELECT *, request_id AS row_key FROM per_request WHERE rn = 1),
g AS (SELECT value, code FROM category_codes WHERE model_id = 'lr_2class_v2' AND column_name = 'gender'),
k AS (SELECT CAST(count(*) AS DOUBLE) AS k FROM g),
w AS (SELECT class_index,
             max(CASE WHEN term = 'intercept' THEN weight END) AS b,
             max(CASE WHEN term = 'age' THEN weight END) AS wa,
             max(CASE WHEN term = 'estimated_salary' THEN weight END) AS ws,
             max(CASE WHEN term = 'gender_code' THEN weight END) AS wg
      FROM model_weights WHERE model_id = 'lr_2class_v2' GROUP BY class_index),
buy AS (SELECT CAST(code AS INTEGER) AS class_index FROM category_codes
        WHERE model_id = 'lr_2class_v2' AND column_name = 'purchased' AND value = '1'),
scored AS (SELECT c.hour_start, c.dealer_code, c.request_id,
                  (SELECT w2.class_index FROM w w2
                   ORDER BY w2.b + w2.wa * c.age + w2.ws * c.estimated_salary + w2.wg * coalesce(g.code, k.k) DESC,
                            w2.class_index LIMIT 1) AS predicted_class,
                  c.age IS NOT NULL AND c.estimated_salary IS NOT NULL AS usable
           FROM chosen c LEFT JOIN g ON c.gender = g.value CROSS JOIN k)
SELECT hour_start AS window_start, dealer_code, count(*) AS requests,
       CAST(sum(CASE WHEN usable THEN 1 ELSE 0 END) AS BIGINT) AS scored,
       CAST(sum(CASE WHEN usable AND predicted_class = (SELECT class_index FROM buy) THEN 1 ELSE 0 END) AS BIGINT) AS predicted_buyers
FROM scored GROUP BY hour_start, dealer_code
