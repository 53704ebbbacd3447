-- Per batch: requests whose gender code or prediction changes if the dictionary is refitted per batch.
WITH chosen AS (SELECT * EXCLUDE (rn) FROM (
             SELECT *, request_id AS row_key,
                    row_number() OVER (PARTITION BY request_id ORDER BY received_at DESC, batch_id DESC,
                                           user_id DESC NULLS LAST, gender DESC NULLS LAST,
                                           age DESC NULLS LAST, estimated_salary DESC NULLS LAST) AS rn
             FROM score_requests) WHERE rn = 1),
batch_counts AS (SELECT batch_id, gender, count(*) AS rows FROM score_requests WHERE gender IS NOT NULL
                 GROUP BY batch_id, gender),
batch_dict AS (SELECT batch_id, gender,
                      CAST(row_number() OVER (PARTITION BY batch_id ORDER BY rows DESC, gender) - 1 AS DOUBLE) AS batch_code
               FROM batch_counts),
batch_k AS (SELECT batch_id, CAST(count(*) AS DOUBLE) AS k FROM batch_dict GROUP BY batch_id),
g AS (SELECT value, code FROM category_codes WHERE model_id = 'lr_2class_v2' AND column_name = 'gender'),
gk AS (SELECT CAST(count(*) AS DOUBLE) AS k FROM g),
w AS (SELECT class_index,
             max(CASE WHEN term = 'intercept' THEN weight END) AS b,
             max(CASE WHEN term = 'age' THEN weight END) AS wa,
             max(CASE WHEN term = 'estimated_salary' THEN weight END) AS ws,
             max(CASE WHEN term = 'gender_code' THEN weight END) AS wg
      FROM model_weights WHERE model_id = 'lr_2class_v2' GROUP BY class_index),
coded AS (SELECT c.row_key, c.batch_id, c.age, c.estimated_salary, coalesce(g.code, gk.k) AS reused,
                 coalesce(bd.batch_code, bk.k, 0) AS refit
          FROM chosen c LEFT JOIN g ON c.gender = g.value CROSS JOIN gk
          LEFT JOIN batch_dict bd ON bd.batch_id = c.batch_id AND bd.gender = c.gender
          LEFT JOIN batch_k bk ON bk.batch_id = c.batch_id
          WHERE c.age IS NOT NULL AND c.estimated_salary IS NOT NULL),
margins AS (SELECT c.row_key, w.class_index,
                   w.b + w.wa * c.age + w.ws * c.estimated_salary + w.wg * c.reused AS m_reused,
                   w.b + w.wa * c.age + w.ws * c.estimated_salary + w.wg * c.refit AS m_refit
            FROM coded c CROSS JOIN w),
ranked AS (SELECT row_key, class_index,
                  row_number() OVER (PARTITION BY row_key ORDER BY m_reused DESC, class_index) AS r1,
                  row_number() OVER (PARTITION BY row_key ORDER BY m_refit DESC, class_index) AS r2
           FROM margins),
picks AS (SELECT row_key, max(CASE WHEN r1 = 1 THEN class_index END) AS p1, max(CASE WHEN r2 = 1 THEN class_index END) AS p2
          FROM ranked GROUP BY row_key)
SELECT c.batch_id, count(*) AS scored, CAST(sum(CASE WHEN c.reused <> c.refit THEN 1 ELSE 0 END) AS BIGINT) AS changed_code,
       CAST(sum(CASE WHEN p.p1 <> p.p2 THEN 1 ELSE 0 END) AS BIGINT) AS changed_prediction
FROM coded c JOIN picks p USING (row_key) GROUP BY c.batch_id
