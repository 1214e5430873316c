-- Half width that a prediction interval needs at each level, and its coverage on other records.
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
scored AS (
  SELECT model, abs(prediction - label) AS error, line_no % 2 <> 0 AS calibrates FROM latest JOIN valid USING (file_name, line_no) WHERE label <> 0),
ranked AS (SELECT model, error, row_number() OVER (PARTITION BY model ORDER BY error) AS k FROM scored WHERE calibrates),
counts AS (SELECT model, count(*) FILTER (calibrates) AS n_calibration, count(*) FILTER (NOT calibrates) AS n_check FROM scored GROUP BY model),
levels AS (SELECT *, (level * (n_calibration + 1) + 99) // 100 AS k FROM counts, (SELECT unnest([50, 80, 90, 95]) AS level)),
widths AS (SELECT l.*, r.error AS half_width FROM levels l LEFT JOIN ranked r ON r.model = l.model AND r.k = l.k)
SELECT model, level, n_calibration, n_check, half_width,
       (SELECT avg(CASE WHEN error <= half_width THEN 1.0 WHEN half_width IS NOT NULL THEN 0.0 END) FROM scored s WHERE s.model = w.model AND NOT calibrates) AS coverage
FROM widths w
