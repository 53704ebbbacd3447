-- Each upload's header, normalised, and whether it matches the expected columns of its kind.
WITH heads AS (
  SELECT file_name,
         CASE WHEN contains(file_name, '/score-') THEN 'score' WHEN contains(file_name, '/leads-') THEN 'leads' END AS kind,
         regexp_replace(line, '\r$', '') AS raw_header,
         list_transform(string_split(regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', ''), ','),
                        lambda x: regexp_replace(lower(trim(x, ' ')), '[^a-z0-9]+', '_', 'g')) AS column_names
  FROM csv_lines WHERE line_no = 1)
SELECT file_name, kind, raw_header, column_names,
       coalesce(length(list_distinct(column_names)) = length(column_names)
                AND column_names = CASE kind WHEN 'leads' THEN ['user_id', 'gender', 'age', 'estimatedsalary', 'purchased']
                                             WHEN 'score' THEN ['user_id', 'gender', 'age', 'estimatedsalary'] END,
                false) AS valid
FROM heads
