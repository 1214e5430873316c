-- Per model: its errors and those of all models' mean prediction on the same records.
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
latest AS (
  SELECT model, file_name, line_no, arg_max(prediction, scored_at) AS prediction
  FROM record_scores WHERE isfinite(prediction) GROUP BY ALL),
scored AS (SELECT * FROM latest JOIN valid USING (file_name, line_no)),
b AS (SELECT file_name, line_no, avg(prediction) AS blend FROM scored GROUP BY ALL)
SELECT model, count(*) AS n, avg(abs(prediction - label)) AS mae, sqrt(avg((prediction - label) ^ 2)) AS rmse,
       avg(abs(blend - label)) AS blend_mae, sqrt(avg((blend - label) ^ 2)) AS blend_rmse
FROM scored JOIN b USING (file_name, line_no) GROUP BY model
