-- Expected and actual buyers per dealer and month of request, by lr_2class_v2 and later outcomes.
WITH named AS (SELECT DISTINCT user_id, dealer_code, requested_at, received_at, request_id, batch_id, age, estimated_salary, gender
          FROM score_requests
          WHERE user_id <> 10000000001 AND age IS NOT NULL AND estimated_salary IS NOT NULL),
monthly AS (SELECT *, CAST(date_trunc('month', requested_at) AS DATE) AS month FROM named),
latest AS (SELECT *, row_number() OVER (PARTITION BY dealer_code, month, user_id ORDER BY requested_at DESC, received_at DESC,
                     request_id DESC, batch_id DESC, age DESC, estimated_salary DESC, gender DESC NULLS LAST) AS rn
           FROM monthly),
prospects AS (SELECT * FROM latest WHERE rn = 1),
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
later AS (SELECT s.dealer_code, s.month, s.user_id, o.purchased, o.price_paid,
                 row_number() OVER (PARTITION BY s.dealer_code, s.month, s.user_id, o.purchased
                                    ORDER BY o.recorded_at, o.outcome_id) AS rn
          FROM scored s JOIN outcomes o ON o.user_id = s.user_id AND o.recorded_at > s.requested_at
          WHERE o.purchased IS NOT NULL),
followed AS (SELECT dealer_code, month, user_id, max(purchased) AS bought,
                    sum(CASE WHEN purchased = 1 AND rn = 1 THEN coalesce(price_paid, 0) ELSE 0 END) AS paid
             FROM later GROUP BY dealer_code, month, user_id)
SELECT s.dealer_code, s.month, count(*) AS prospects, count(f.user_id) AS known,
       sum(CASE WHEN f.user_id IS NOT NULL THEN s.prob_buy ELSE 0 END) AS expected_buyers,
       CAST(sum(CASE WHEN f.bought = 1 THEN 1 ELSE 0 END) AS BIGINT) AS actual_buyers, sum(coalesce(f.paid, 0)) AS sales
FROM scored s LEFT JOIN followed f ON f.dealer_code = s.dealer_code AND f.month = s.month AND f.user_id = s.user_id
GROUP BY s.dealer_code, s.month
