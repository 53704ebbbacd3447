-- Holdout quality of every deployed model: confusion counts, accuracy, weighted F1.
WITH RECURSIVE holdout AS (SELECT *, row_number() OVER () AS row_key FROM leads
            WHERE age IS NOT NULL AND estimated_salary IS NOT NULL AND purchased IS NOT NULL
              AND CAST(('0x' || substr(md5('5043:' || CAST(user_id AS VARCHAR)), 1, 8)) AS BIGINT) % 10000 >= 7000),
g_a AS (SELECT value, code FROM category_codes WHERE model_id = 'lr_3class_v1' AND column_name = 'gender'),
k_a AS (SELECT CAST(count(*) AS DOUBLE) AS k FROM g_a),
classes_a AS (SELECT value, CAST(code AS INTEGER) AS class_index FROM category_codes
                 WHERE model_id = 'lr_3class_v1' AND column_name = 'purchased'),
coded_a AS (SELECT s.*, coalesce(g.code, k.k) AS gender_code FROM holdout s LEFT JOIN g_a g ON s.gender = g.value
               CROSS JOIN k_a k WHERE s.age IS NOT NULL AND s.estimated_salary IS NOT NULL),
w_a AS (SELECT class_index,
             max(CASE WHEN term = 'intercept' THEN weight END) AS b,
             max(CASE WHEN term = 'age' THEN weight END) AS wa,
             max(CASE WHEN term = 'estimated_salary' THEN weight END) AS ws,
             max(CASE WHEN term = 'gender_code' THEN weight END) AS wg
      FROM model_weights WHERE model_id = 'lr_3class_v1' GROUP BY class_index),
shifted_a AS (SELECT row_key, class_index, exp(m - max(m) OVER (PARTITION BY row_key)) AS e FROM (
    SELECT c.row_key, w.class_index, w.b + w.wa * c.age + w.ws * c.estimated_salary + w.wg * c.gender_code AS m
    FROM coded_a c CROSS JOIN w_a w)),
probs_a AS (SELECT row_key, class_index, e / sum(e) OVER (PARTITION BY row_key) AS p FROM shifted_a),
best_a AS (SELECT row_key, class_index AS predicted_class,
                row_number() OVER (PARTITION BY row_key ORDER BY p DESC, class_index) AS rn FROM probs_a),
result_a AS (SELECT c.*, 'lr_3class_v1' AS model_id, pb.p AS prob_buy,
                  CAST(b.predicted_class AS INTEGER) AS predicted_class, CAST(cl.value AS INTEGER) AS predicted
           FROM coded_a c
           JOIN best_a b ON b.row_key = c.row_key AND b.rn = 1
           JOIN probs_a pb ON pb.row_key = c.row_key
                AND pb.class_index = (SELECT class_index FROM classes_a WHERE value = '1')
           LEFT JOIN classes_a cl ON cl.class_index = b.predicted_class AND cl.value <> '__unknown'),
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
g_c AS (SELECT value, code FROM category_codes WHERE model_id = 'lr_2class_v3' AND column_name = 'gender'),
k_c AS (SELECT CAST(count(*) AS DOUBLE) AS k FROM g_c),
classes_c AS (SELECT value, CAST(code AS INTEGER) AS class_index FROM category_codes
                 WHERE model_id = 'lr_2class_v3' AND column_name = 'purchased'),
coded_c AS (SELECT s.*, coalesce(g.code, k.k) AS gender_code FROM holdout s LEFT JOIN g_c g ON s.gender = g.value
               CROSS JOIN k_c k WHERE s.age IS NOT NULL AND s.estimated_salary IS NOT NULL),
w_c AS (SELECT class_index,
             max(CASE WHEN term = 'intercept' THEN weight END) AS b,
             max(CASE WHEN term = 'age' THEN weight END) AS wa,
             max(CASE WHEN term = 'estimated_salary' THEN weight END) AS ws,
             max(CASE WHEN term = 'gender_code' THEN weight END) AS wg
      FROM model_weights WHERE model_id = 'lr_2class_v3' GROUP BY class_index),
shifted_c AS (SELECT row_key, class_index, exp(m - max(m) OVER (PARTITION BY row_key)) AS e FROM (
    SELECT c.row_key, w.class_index, w.b + w.wa * c.age + w.ws * c.estimated_salary + w.wg * c.gender_code AS m
    FROM coded_c c CROSS JOIN w_c w)),
probs_c AS (SELECT row_key, class_index, e / sum(e) OVER (PARTITION BY row_key) AS p FROM shifted_c),
best_c AS (SELECT row_key, class_index AS predicted_class,
                row_number() OVER (PARTITION BY row_key ORDER BY p DESC, class_index) AS rn FROM probs_c),
result_c AS (SELECT c.*, 'lr_2class_v3' AS model_id, pb.p AS prob_buy,
                  CAST(b.predicted_class AS INTEGER) AS predicted_class, CAST(cl.value AS INTEGER) AS predicted
           FROM coded_c c
           JOIN best_c b ON b.row_key = c.row_key AND b.rn = 1
           JOIN probs_c pb ON pb.row_key = c.row_key
                AND pb.class_index = (SELECT class_index FROM classes_c WHERE value = '1')
           LEFT JOIN classes_c cl ON cl.class_index = b.predicted_class AND cl.value <> '__unknown'),
g_d AS (SELECT value, code FROM category_codes WHERE model_id = 'rf_3class_v1' AND column_name = 'gender'),
k_d AS (SELECT CAST(count(*) AS DOUBLE) AS k FROM g_d),
classes_d AS (SELECT value, CAST(code AS INTEGER) AS class_index FROM category_codes
                 WHERE model_id = 'rf_3class_v1' AND column_name = 'purchased'),
coded_d AS (SELECT s.*, coalesce(g.code, k.k) AS gender_code FROM holdout s LEFT JOIN g_d g ON s.gender = g.value
               CROSS JOIN k_d k WHERE s.age IS NOT NULL AND s.estimated_salary IS NOT NULL),
nodes_d AS (SELECT * FROM forest_nodes WHERE model_id = 'rf_3class_v1'),
walk_d(row_key, tree_id, node_id) AS (
  SELECT c.row_key, t.tree_id, 0 FROM coded_d c CROSS JOIN (SELECT DISTINCT tree_id FROM nodes_d) t
  UNION ALL
  SELECT w.row_key, w.tree_id,
         CASE WHEN (n.left_codes IS NOT NULL AND list_contains(n.left_codes, CAST(c.gender_code AS INTEGER)))
                OR (n.left_codes IS NULL AND
                    CASE n.feature WHEN 'age' THEN c.age WHEN 'estimated_salary' THEN c.estimated_salary
                                   ELSE c.gender_code END <= n.threshold)
              THEN n.left_child ELSE n.right_child END
  FROM walk_d w JOIN nodes_d n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  JOIN coded_d c ON c.row_key = w.row_key
  WHERE n.feature IS NOT NULL),
votes_d AS (SELECT w.row_key, [sum(n.class_shares[1]), sum(n.class_shares[2]), sum(n.class_shares[3])] AS votes
          FROM walk_d w JOIN nodes_d n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
          WHERE n.feature IS NULL GROUP BY w.row_key),
result_d AS (SELECT c.*, 'rf_3class_v1' AS model_id,
                  v.votes[(SELECT class_index FROM classes_d WHERE value = '1') + 1] / list_sum(v.votes) AS prob_buy,
                  CAST(list_position(v.votes, list_max(v.votes)) - 1 AS INTEGER) AS predicted_class,
                  CAST(cl.value AS INTEGER) AS predicted
           FROM coded_d c JOIN votes_d v ON v.row_key = c.row_key
           LEFT JOIN classes_d cl ON cl.class_index = list_position(v.votes, list_max(v.votes)) - 1
                AND cl.value <> '__unknown'),
scored AS (SELECT * FROM result_a UNION ALL BY NAME SELECT * FROM result_b
                UNION ALL BY NAME SELECT * FROM result_c UNION ALL BY NAME SELECT * FROM result_d)
SELECT model_id, count(*) AS n,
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
FROM scored GROUP BY model_id
