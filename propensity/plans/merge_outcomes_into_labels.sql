-- Current label per customer: latest outcome if any, else the latest lead's.
WITH versions AS (SELECT DISTINCT * FROM leads),
ranked_leads AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY captured_at DESC NULLS LAST,
                   purchased DESC NULLS LAST, estimated_salary DESC NULLS LAST, age DESC NULLS LAST,
                   gender DESC NULLS LAST, dealer_code DESC, source DESC, notes DESC NULLS LAST) AS rn,
                   count(*) OVER (PARTITION BY user_id) AS versions
                 FROM versions),
latest_lead AS (SELECT user_id, gender, age, estimated_salary, purchased, dealer_code, source, captured_at, versions
                FROM ranked_leads WHERE rn = 1), known AS (SELECT DISTINCT user_id, outcome_id, purchased, price_paid, source, recorded_at
          FROM outcomes WHERE purchased IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY recorded_at DESC, outcome_id DESC,
                                        purchased DESC, price_paid DESC NULLS LAST, source DESC) AS rn,
                  count(DISTINCT outcome_id) OVER (PARTITION BY user_id) AS outcomes_seen
           FROM known),
latest_outcome AS (SELECT user_id, outcome_id, purchased, price_paid, source, recorded_at, outcomes_seen
                   FROM ranked WHERE rn = 1)
SELECT coalesce(l.user_id, o.user_id) AS user_id, l.gender, l.age, l.estimated_salary,
       CASE WHEN o.user_id IS NOT NULL THEN o.purchased ELSE l.purchased END AS label,
       CASE WHEN o.user_id IS NOT NULL THEN 'outcome' ELSE 'lead' END AS label_source,
       coalesce(l.user_id IS NOT NULL AND o.user_id IS NOT NULL AND l.purchased IS NOT NULL
                AND o.purchased IS NOT NULL AND l.purchased <> o.purchased, false) AS label_changed
FROM latest_lead l FULL OUTER JOIN latest_outcome o ON l.user_id = o.user_id
