-- The latest captured version of each lead, with its number of versions.
WITH versions AS (SELECT DISTINCT * FROM leads),
ranked_leads AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY captured_at DESC NULLS LAST,
                   purchased DESC NULLS LAST, estimated_salary DESC NULLS LAST, age DESC NULLS LAST,
                   gender DESC NULLS LAST, dealer_code DESC, source DESC, notes DESC NULLS LAST) AS rn,
                   count(*) OVER (PARTITION BY user_id) AS versions
                 FROM versions),
latest_lead AS (SELECT user_id, gender, age, estimated_salary, purchased, dealer_code, source, captured_at, versions
                FROM ranked_leads WHERE rn = 1)
SELECT * FROM latest_lead
