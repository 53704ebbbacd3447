-- Every chosen request scored by the deployed forest rf_3class_v1 (recursive tree walk).
WITH RECURSIVE chosen AS (SELECT * EXCLUDE (rn) FROM (
             SELECT *, request_id AS row_key,
                    row_number() OVER (PARTITION BY request_id ORDER BY received_at DESC, batch_id DESC,
                                           user_id DESC NULLS LAST, gender DESC NULLS LAST,
                                           age DESC NULLS LAST, estimated_salary DESC NULLS LAST) AS rn
             FROM score_requests) WHERE rn = 1),
g AS (SELECT value, code FROM category_codes WHERE model_id = 'rf_3class_v1' AND column_name = 'gender'),
k AS (SELECT CAST(count(*) AS DOUBLE) AS k FROM g),
classes AS (SELECT value, CAST(code AS INTEGER) AS class_index FROM category_codes
            WHERE model_id = 'rf_3class_v1' AND column_name = 'purchased'),
coded AS (SELECT s.*, coalesce(g.code, k.k) AS gender_code FROM chosen s LEFT JOIN g ON s.gender = g.value CROSS JOIN k
          WHERE s.age IS NOT NULL AND s.estimated_salary IS NOT NULL),
nodes AS (SELECT * FROM forest_nodes WHERE model_id = 'rf_3class_v1'),
walk(row_key, tree_id, node_id) AS (
  SELECT c.row_key, t.tree_id, 0 FROM coded c CROSS JOIN (SELECT DISTINCT tree_id FROM nodes) t
  UNION ALL
  SELECT w.row_key, w.tree_id,
         CASE WHEN (n.left_codes IS NOT NULL AND list_contains(n.left_codes, CAST(c.gender_code AS INTEGER)))
                OR (n.left_codes IS NULL AND
                    CASE n.feature WHEN 'age' THEN c.age WHEN 'estimated_salary' THEN c.estimated_salary
                                   ELSE c.gender_code END <= n.threshold)
              THEN n.left_child ELSE n.right_child END
  FROM walk w JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  JOIN coded c ON c.row_key = w.row_key
  WHERE n.feature IS NOT NULL),
leaf AS (SELECT w.row_key, n.class_shares FROM walk w JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
         WHERE n.feature IS NULL),
votes AS (SELECT row_key, [sum(class_shares[1]), sum(class_shares[2]), sum(class_shares[3])] AS votes
          FROM leaf GROUP BY row_key),
best AS (SELECT row_key, votes, CAST(list_position(votes, list_max(votes)) - 1 AS INTEGER) AS predicted_class FROM votes),
result AS (SELECT c.*, 'rf_3class_v1' AS model_id, b.votes,
                  b.votes[(SELECT class_index FROM classes WHERE value = '1') + 1] / list_sum(b.votes) AS prob_buy,
                  b.predicted_class, CAST(cl.value AS INTEGER) AS predicted
           FROM coded c JOIN best b ON b.row_key = c.row_key
           LEFT JOIN classes cl ON cl.class_index = b.predicted_class AND cl.value <> '__unknown')
SELECT request_id, batch_id, user_id, votes, prob_buy, predicted_class, predicted FROM result
