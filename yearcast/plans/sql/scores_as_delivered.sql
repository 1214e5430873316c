-- Every score with the delivery of its line in force when it was written.
WITH raw AS (
  SELECT 'test' AS split, * FROM test_lines),
cur AS (SELECT DISTINCT file_name, line_no, landed_at, line FROM raw),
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
  SELECT file_name, line_no, landed_at, vals[1] AS label
  FROM (SELECT *, CAST(string_split(norm, ',') AS DOUBLE[]) AS vals FROM cls WHERE reason IS NULL)),
scores AS (SELECT DISTINCT * FROM record_scores),
in_force AS (
  SELECT s.*, (SELECT max(landed_at) FROM cur c WHERE c.file_name = s.file_name AND c.line_no = s.line_no AND c.landed_at <= s.scored_at) AS landed_at,
         EXISTS (SELECT 1 FROM cur c WHERE c.file_name = s.file_name AND c.line_no = s.line_no AND c.landed_at > s.scored_at) AS superseded
  FROM scores s)
SELECT model, file_name, line_no, scored_at, prediction, landed_at, label, abs(prediction - label) AS difference, superseded
FROM in_force LEFT JOIN valid USING (file_name, line_no, landed_at)
