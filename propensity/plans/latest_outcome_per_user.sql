-- The latest known purchase outcome per customer.
WITH known AS (SELECT DISTINCT user_id, outcome_id, purchased, price_paid, source, recorded_at
          FROM outcomes WHERE purchased IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY recorded_at DESC, outcome_id DESC,
                                        purchased DESC, price_paid DESC NULLS LAST, source DESC) AS rn,
                  count(DISTINCT outcome_id) OVER (PARTITION BY user_id) AS outcomes_seen
           FROM known),
latest_outcome AS (SELECT user_id, outcome_id, purchased, price_paid, source, recorded_at, outcomes_seen
                   FROM ranked WHERE rn = 1)
SELECT * FROM latest_outcome
