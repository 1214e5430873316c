-- Per delivery: counts of valid, blank, non-numeric and wrong-width lines, and whether superseded.
WITH raw AS (SELECT 'train' AS split, * FROM train_lines UNION ALL SELECT 'test' AS split, * FROM test_lines),
cl AS (SELECT *, regexp_replace(regexp_replace(line, '\r$', ''), ',+$', '') AS cleaned FROM raw),
nm AS (SELECT *, regexp_replace(regexp_replace(cleaned, '[ \t]*,[ \t]*', ',', 'g'), '^[ \t]+|[ \t]+$', '', 'g') AS norm,
              len(string_split(cleaned, ',')) AS n_fields FROM cl),
cls AS (
  SELECT *, CASE
      WHEN regexp_full_match(cleaned, '[ \t]*') THEN 'blank'
      WHEN NOT regexp_full_match(norm, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?(,[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)*') THEN 'not_numeric'
      WHEN n_fields <> 91 THEN 'width' END AS reason
  FROM nm),
d AS (
  SELECT split, file_name, landed_at, count(*) AS n_lines, count(*) FILTER (WHERE reason IS NULL) AS n_valid,
         count(*) FILTER (WHERE reason = 'blank') AS n_blank, count(*) FILTER (WHERE reason = 'not_numeric') AS n_not_numeric,
         count(*) FILTER (WHERE reason = 'width') AS n_width
  FROM cls GROUP BY split, file_name, landed_at)
SELECT *, landed_at < max(landed_at) OVER (PARTITION BY split, file_name) AS superseded FROM d
