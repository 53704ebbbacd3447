-- Per upload file: data, blank, loaded, malformed and repeated lines.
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
files AS (SELECT file_name, min(loaded_at) AS loaded_at FROM lines WHERE kind IS NOT NULL GROUP BY file_name),
first_lines AS (SELECT DISTINCT file_name, text AS header FROM lines WHERE line_no = 1),
per_text AS (SELECT file_name, text, count(*) AS copies,
                    CAST(sum(CASE WHEN status = 'loaded' THEN 1 ELSE 0 END) AS BIGINT) AS loaded,
                    CAST(sum(CASE WHEN status = 'blank' THEN 1 ELSE 0 END) AS BIGINT) AS blank
             FROM classified GROUP BY file_name, text),
per_file AS (SELECT file_name, CAST(sum(copies) AS BIGINT) AS data_lines, CAST(sum(blank) AS BIGINT) AS blank_lines,
                    CAST(sum(loaded) AS BIGINT) AS loaded_rows,
                    CAST(sum(copies) - sum(loaded) - sum(blank) AS BIGINT) AS malformed_lines,
                    CAST(sum(CASE WHEN text <> '' THEN copies - 1 + CAST(coalesce(text = header, false) AS INT) ELSE 0 END) AS BIGINT) AS repeated_lines
             FROM per_text LEFT JOIN first_lines USING (file_name) GROUP BY file_name)
SELECT f.file_name, f.loaded_at, coalesce(p.data_lines, 0) AS data_lines, coalesce(p.blank_lines, 0) AS blank_lines,
       coalesce(p.loaded_rows, 0) AS loaded_rows, coalesce(p.malformed_lines, 0) AS malformed_lines,
       coalesce(p.repeated_lines, 0) AS repeated_lines
FROM files f LEFT JOIN per_file p USING (file_name)
