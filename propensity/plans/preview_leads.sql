-- The first 25 leads in a repeatable order.
SELECT user_id, gender, age, estimated_salary, purchased, dealer_code, source, captured_at
FROM leads
ORDER BY user_id NULLS FIRST, captured_at NULLS FIRST, purchased NULLS FIRST, estimated_salary NULLS FIRST,
         age NULLS FIRST, gender NULLS FIRST
LIMIT 25
