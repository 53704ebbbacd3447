-- Every data line of uploaded scoring files with its status and prediction by lr_2class_v2.
WITH lines AS (
  SELECT file_name, line_no, loaded_at, regexp_replace(line, '\r$', '') AS text,
         CASE WHEN contains(file_name, '/score-') THEN 'score' WHEN contains(file_name, '/leads-') THEN 'leads' END AS kind
  FROM csv_lines),
heads AS (
  SELECT file_name,
         list_transform(string_split(regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', ''), ','),
                        lambda x: regexp_replace(lower(trim(x, ' ')), '[^a-z0-9]+', '_', 'g')) AS names
  FROM csv_lines WHERE line_no = 1),
checked AS (
  SELECT h.file_name,
         coalesce(length(list_distinct(h.names)) = length(h.names)
                  AND h.names = CASE l.kind WHEN 'leads' THEN ['user_id', 'gender', 'age', 'estimatedsalary', 'purchased']
                                            WHEN 'score' THEN ['user_id', 'gender', 'age', 'estimatedsalary'] END,
                  false) AS valid
  FROM heads h JOIN lines l ON l.file_name = h.file_name AND l.line_no = 1),
fielded AS (
  SELECT l.*, c.valid,
         list_transform(regexp_extract_all(l.text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                        lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                       THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) AS f
  FROM lines l LEFT JOIN checked c USING (file_name)
  WHERE l.line_no > 1 AND l.kind IS NOT NULL),
classified AS (
  SELECT *,
         CASE WHEN text = '' THEN 'blank'
              WHEN NOT coalesce(valid, false) THEN 'bad_header'
              WHEN length(f) <> CASE kind WHEN 'leads' THEN 5 ELSE 4 END THEN 'field_count'
              WHEN NOT (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL)
                OR NOT (f[3] = '' OR (regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL))
                OR NOT (f[4] = '' OR (regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL))
                OR (kind = 'leads' AND NOT (f[5] = ''
                    OR (regexp_full_match(f[5], '[+-]?[0-9]+') AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL)))
              THEN 'bad_number'
              ELSE 'loaded' END AS status
  FROM fielded),
parsed AS (SELECT file_name, line_no, status, TRY_CAST(CASE WHEN status = 'loaded' THEN f[1] END AS BIGINT) AS user_id,
                  nullif(f[2], '') AS gender, TRY_CAST(CASE WHEN status = 'loaded' THEN nullif(f[3], '') END AS INTEGER) AS age,
                  TRY_CAST(CASE WHEN status = 'loaded' THEN nullif(f[4], '') END AS INTEGER) AS estimated_salary
           FROM classified WHERE status <> 'blank' AND kind = 'score'),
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
           FROM parsed p LEFT JOIN g ON p.gender = g.value CROSS JOIN k CROSS JOIN buy CROSS JOIN rest)
SELECT file_name, line_no,
       CASE WHEN status <> 'loaded' THEN 'malformed' WHEN prob_buy IS NULL THEN 'incomplete' ELSE 'scored' END AS status,
       user_id, prob_buy, CASE WHEN prob_buy IS NOT NULL THEN CAST(prob_buy > 0.5 AS INTEGER) END AS predicted
FROM scored
