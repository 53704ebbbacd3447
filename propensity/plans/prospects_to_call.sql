-- Each dealer's 100 likeliest buyers by lr_2class_v2 among customers not known to have bought.
WITH named AS (SELECT DISTINCT user_id, dealer_code, requested_at, received_at, request_id, batch_id, age, estimated_salary, gender
          FROM score_requests
          WHERE user_id <> 10000000001 AND age IS NOT NULL AND estimated_salary IS NOT NULL),
latest AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY requested_at DESC, received_at DESC, request_id DESC,
                     batch_id DESC, dealer_code DESC, age DESC, estimated_salary DESC, gender DESC NULLS LAST) AS rn
           FROM named),
leads_ranked AS (SELECT user_id, purchased, row_number() OVER (PARTITION BY user_id ORDER BY captured_at DESC,
                        purchased DESC NULLS LAST) AS rn FROM leads),
outcomes_ranked AS (SELECT user_id, purchased, row_number() OVER (PARTITION BY user_id ORDER BY recorded_at DESC,
                           outcome_id DESC) AS rn FROM outcomes WHERE purchased IS NOT NULL),
bought AS (SELECT user_id FROM outcomes_ranked WHERE rn = 1 AND purchased = 1
           UNION SELECT l.user_id FROM leads_ranked l WHERE l.rn = 1 AND l.purchased = 1
                 AND NOT EXISTS (SELECT 1 FROM outcomes_ranked o WHERE o.user_id = l.user_id)),
prospects AS (SELECT * FROM latest WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM bought b WHERE b.user_id = latest.user_id)),
g AS (SELECT value, code FROM category_codes WHERE model_id = 'lr_2class_v2' AND column_name = 'gender'),
k AS (SELECT CAST(count(*) AS DOUBLE) AS k FROM g),
w AS (SELECT class_index,
             max(CASE WHEN term = 'intercept' THEN weight END) AS b,
             max(CASE WHEN term = 'age' THEN weight END) AS wa,
             max(CASE WHEN term = 'estimated_salary' THEN weight END) AS ws,
             max(CASE WHEN term = 'gender_code' THEN weight END) AS wg
      FROM model_weights WHERE model_id = 'lr_2class_v2' GROUP BY class_index),
buy AS (SELECT w.* FROM w JOIN category_codes c ON CAST(c.code AS INTEGER) = w.class_index
        WHERE c.model_id = 'lr_2class_v2' AND c.column_name = 'purchased' AND c.value = '1'),
rest AS (SELECT w.* FROM w JOIN category_codes c ON CAST(c.code AS INTEGER) = w.class_index
         WHERE c.model_id = 'lr_2class_v2' AND c.column_name = 'purchased' AND c.value = '0'),
scored AS (SELECT p.*, 1 / (1 + exp(rest.b - buy.b + (rest.wa - buy.wa) * p.age + (rest.ws - buy.ws) * p.estimated_salary
                                    + (rest.wg - buy.wg) * coalesce(g.code, k.k))) AS prob_buy
           FROM prospects p LEFT JOIN g ON p.gender = g.value CROSS JOIN k CROSS JOIN buy CROSS JOIN rest),
ranked AS (SELECT *, row_number() OVER (PARTITION BY dealer_code ORDER BY round(prob_buy, 9) DESC, user_id) AS place FROM scored)
SELECT dealer_code, CAST(place AS INTEGER) AS rank, user_id, request_id, gender, age, estimated_salary, prob_buy
FROM ranked WHERE place <= 100
