-- Buyer share among labelled leads per dealer, plus an overall row.
WITH labelled AS (SELECT * FROM leads WHERE purchased IS NOT NULL),
per_dealer AS (
  SELECT l.dealer_code, d.region, count(*) AS labelled_rows, CAST(sum(CASE WHEN purchased = 1 THEN 1 ELSE 0 END) AS BIGINT) AS buyers
  FROM labelled l LEFT JOIN dealers d USING (dealer_code) GROUP BY l.dealer_code, d.region
  UNION ALL
  SELECT 'ALL', NULL, count(*), CAST(sum(CASE WHEN purchased = 1 THEN 1 ELSE 0 END) AS BIGINT) FROM labelled)
SELECT dealer_code, region, labelled_rows, CAST(buyers AS BIGINT) AS buyers, buyers / labelled_rows AS buyer_rate
FROM per_dealer
