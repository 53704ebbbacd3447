-- Reconciled customers who bought.
WITH chosen AS (SELECT * EXCLUDE (rn) FROM (
             SELECT *, request_id AS row_key,
                    row_number() OVER (PARTITION BY request_id ORDER BY received_at DESC, batch_id DESC,
                                           user_id DESC NULLS LAST, gender DESC NULLS LAST,
                                           age DESC NULLS LAST, estimated_salary DESC NULLS LAST) AS rn
             FROM score_requests) WHERE rn = 1),
g AS (SELECT value, code FROM category_codes WHERE model_id = 'lr_2class_v2' AND column_name = 'gender'),
k AS (SELECT CAST(count(*) AS DOUBLE) AS k FROM g),
classes AS (SELECT value, CAST(code AS INTEGER) AS class_index FROM category_codes
            WHERE model_id = 'lr_2class_v2' AND column_name = 'purchased'),
w AS (SELECT class_index,
             max(CASE WHEN term = 'intercept' THEN weight END) AS b,
             max(CASE WHEN term = 'age' THEN weight END) AS wa,
             max(CASE WHEN term = 'estimated_salary' THEN weight END) AS ws,
             max(CASE WHEN term = 'gender_code' THEN weight END) AS wg
      FROM model_weights WHERE model_id = 'lr_2class_v2' GROUP BY class_index),
coded AS (SELECT s.*, coalesce(g.code, k.k) AS gender_code FROM chosen s LEFT JOIN g ON s.gender = g.value CROSS JOIN k
          WHERE s.age IS NOT NULL AND s.estimated_salary IS NOT NULL),
margins AS (SELECT c.row_key, w.class_index, w.b + w.wa * c.age + w.ws * c.estimated_salary + w.wg * c.gender_code AS m
            FROM coded c CROSS JOIN w),
shifted AS (SELECT row_key, class_index, exp(m - max(m) OVER (PARTITION BY row_key)) AS e FROM margins),
probs AS (SELECT row_key, class_index, e / sum(e) OVER (PARTITION BY row_key) AS p FROM shifted),
best AS (SELECT row_key, class_index AS predicted_class,
                row_number() OVER (PARTITION BY row_key ORDER BY p DESC, class_index) AS rn FROM probs),
result AS (SELECT c.*, 'lr_2class_v2' AS model_id, pb.p AS prob_buy, CAST(b.predicted_class AS INTEGER) AS predicted_class,
                  CAST(cl.value AS INTEGER) AS predicted
           FROM coded c
           JOIN best b ON b.row_key = c.row_key AND b.rn = 1
           JOIN probs pb ON pb.row_key = c.row_key AND pb.class_index = (SELECT class_index FROM classes WHERE value = '1')
           LEFT JOIN classes cl ON cl.class_index = b.predicted_class AND cl.value <> '__unknown'),
reconciled AS (SELECT DISTINCT l.user_id, l.gender, l.age, l.estimated_salary, l.purchased, r.predicted
               FROM leads l JOIN result r ON l.user_id = r.user_id)
SELECT * FROM reconciled WHERE purchased = 1
