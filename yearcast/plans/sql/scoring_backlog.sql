-- Per saved model and test file: lines due, never scored, and delivered again since.
WITH raw AS (
  SELECT 'test' AS split, * FROM test_lines),
cur AS (SELECT split, file_name, line_no, arg_max(line, landed_at) AS line FROM raw GROUP BY split, file_name, line_no),
cl AS (SELECT *, regexp_replace(regexp_replace(line, '\r$', ''), ',+$', '') AS cleaned FROM cur),
nm AS (SELECT *, regexp_replace(regexp_replace(cleaned, '[ \t]*,[ \t]*', ',', 'g'), '^[ \t]+|[ \t]+$', '', 'g') AS norm,
              len(string_split(cleaned, ',')) AS n_fields FROM cl),
cls AS (
  SELECT *, CASE
      WHEN regexp_full_match(cleaned, '[ \t]*') THEN 'blank'
      WHEN NOT regexp_full_match(norm, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?(,[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)*') THEN 'not_numeric'
      WHEN n_fields <> 91 THEN 'width' END AS reason
  FROM nm),
valid AS (
  SELECT split, file_name, line_no, vals[1] AS label, vals[2:] AS features
  FROM (SELECT *, CAST(string_split(norm, ',') AS DOUBLE[]) AS vals FROM cls WHERE reason IS NULL)),
landed AS (SELECT file_name, line_no, max(landed_at) AS landed_at FROM test_lines GROUP BY ALL),
m AS (
  SELECT dir_name AS model, TRY_CAST(regexp_extract(dir_name, '_([0-9]+)$', 1) AS INTEGER) AS year FROM model_dirs
  WHERE regexp_matches(dir_name, '^(RandomForest|GBT|LinReg)_([0-9]+\.[0-9]+([eE][+-]?[0-9]+)?)_([0-9]+)$')),
last AS (SELECT model, file_name, line_no, max(scored_at) AS scored_at FROM record_scores WHERE prediction IS NOT NULL GROUP BY ALL),
state AS (
  SELECT m.model, v.file_name, last.scored_at, landed.landed_at
  FROM m JOIN valid v ON m.year = 0 OR v.label > m.year
  JOIN landed ON landed.file_name = v.file_name AND landed.line_no = v.line_no
  LEFT JOIN last ON last.model = m.model AND last.file_name = v.file_name AND last.line_no = v.line_no)
SELECT model, file_name, count(*) AS n_due, count(*) FILTER (WHERE scored_at IS NULL) AS n_missing,
       count(*) FILTER (WHERE scored_at < landed_at) AS n_stale
FROM state GROUP BY ALL HAVING n_missing + n_stale > 0
