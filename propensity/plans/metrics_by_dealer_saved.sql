-- Holdout quality of lr_2class_v2 per dealer region.
WITH holdout AS (SELECT *, row_number() OVER () AS row_key FROM leads
            WHERE age IS NOT NULL AND estimated_salary IS NOT NULL AND purchased IS NOT NULL
              AND CAST(('0x' || substr(md5('5043:' || CAST(user_id AS VARCHAR)), 1, 8)) AS BIGINT) % 10000 >= 7000),
g_b AS (SELECT value, code FROM category_codes WHERE model_id = 'lr_2class_v2' AND column_name = 'gender'),
k_b AS (SELECT CAST(count(*) AS DOUBLE) AS k FROM g_b),
classes_b AS (SELECT value, CAST(code AS INTEGER) AS class_index FROM category_codes
                 WHERE model_id = 'lr_2class_v2' AND column_name = 'purchased'),
coded_b AS (SELECT s.*, coalesce(g.code, k.k) AS gender_code FROM holdout s LEFT JOIN g_b g ON s.gender = g.value
               CROSS JOIN k_b k WHERE s.age IS NOT NULL AND s.estimated_salary IS NOT NULL),
w_b AS (SELECT class_index,
             max(CASE WHEN term = 'intercept' THEN weight END) AS b,
             max(CASE WHEN term = 'age' THEN weight END) AS wa,
             max(CASE WHEN term = 'estimated_salary' THEN weight END) AS ws,
             max(CASE WHEN term = 'gender_code' THEN weight END) AS wg
      FROM model_weights WHERE model_id = 'lr_2class_v2' GROUP BY class_index),
shifted_b AS (SELECT row_key, class_index, exp(m - max(m) OVER (PARTITION BY row_key)) AS e FROM (
    SELECT c.row_key, w.class_index, w.b + w.wa * c.age + w.ws * c.estimated_salary + w.wg * c.gender_code AS m
    FROM coded_b c CROSS JOIN w_b w)),
probs_b AS (SELECT row_key, class_index, e / sum(e) OVER (PARTITION BY row_key) AS p FROM shifted_b),
best_b AS (SELECT row_key, class_index AS predicted_class,
                row_number() OVER (PARTITION BY row_key ORDER BY p DESC, class_index) AS rn FROM probs_b),
result_b AS (SELECT c.*, 'lr_2class_v2' AS model_id, pb.p AS prob_buy,
                  CAST(b.predicted_class AS INTEGER) AS predicted_class, CAST(cl.value AS INTEGER) AS predicted
           FROM coded_b c
           JOIN best_b b ON b.row_key = c.row_key AND b.rn = 1
           JOIN probs_b pb ON pb.row_key = c.row_key
                AND pb.class_index = (SELECT class_index FROM classes_b WHERE value = '1')
           LEFT JOIN classes_b cl ON cl.class_index = b.predicted_class AND cl.value <> '__unknown'),
regional AS (SELECT r.*, d.region FROM result_b r LEFT JOIN dealers d USING (dealer_code))
SELECT region, n, buyers, accuracy, weighted_f1 FROM (
SELECT region, count(*) AS n, CAST(sum(CASE WHEN purchased = 1 THEN 1 ELSE 0 END) AS BIGINT) AS buyers,
       CAST(sum(CASE WHEN purchased = 0 AND predicted_class = 0 THEN 1 ELSE 0 END) AS BIGINT) AS true_neg,
       CAST(sum(CASE WHEN purchased = 0 AND predicted_class = 1 THEN 1 ELSE 0 END) AS BIGINT) AS false_pos,
       CAST(sum(CASE WHEN purchased = 1 AND predicted_class = 0 THEN 1 ELSE 0 END) AS BIGINT) AS false_neg,
       CAST(sum(CASE WHEN purchased = 1 AND predicted_class = 1 THEN 1 ELSE 0 END) AS BIGINT) AS true_pos,
       (CAST(sum(CASE WHEN purchased = 0 AND predicted_class = 0 THEN 1 ELSE 0 END) AS BIGINT) + CAST(sum(CASE WHEN purchased = 1 AND predicted_class = 1 THEN 1 ELSE 0 END) AS BIGINT)) / count(*) AS accuracy,
       (CAST(sum(CASE WHEN purchased = 0 THEN 1 ELSE 0 END) AS BIGINT) *
          coalesce(2.0 * CAST(sum(CASE WHEN purchased = 0 AND predicted_class = 0 THEN 1 ELSE 0 END) AS BIGINT)
                   / nullif(CAST(sum(CASE WHEN purchased = 0 THEN 1 ELSE 0 END) AS BIGINT) + CAST(sum(CASE WHEN predicted_class = 0 THEN 1 ELSE 0 END) AS BIGINT), 0), 0)
        + CAST(sum(CASE WHEN purchased = 1 THEN 1 ELSE 0 END) AS BIGINT) *
          coalesce(2.0 * CAST(sum(CASE WHEN purchased = 1 AND predicted_class = 1 THEN 1 ELSE 0 END) AS BIGINT)
                   / nullif(CAST(sum(CASE WHEN purchased = 1 THEN 1 ELSE 0 END) AS BIGINT) + CAST(sum(CASE WHEN predicted_class = 1 THEN 1 ELSE 0 END) AS BIGINT), 0), 0)
       ) / count(*) AS weighted_f1
FROM regional GROUP BY region)
