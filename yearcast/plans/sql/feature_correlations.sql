-- Correlation of every pair among the year (slot 0) and the feature slots, on known years.
WITH raw AS (
  SELECT 'train' AS split, * FROM train_lines),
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
s AS (
  SELECT file_name, line_no, unnest(list_prepend(label, features)) AS v, unnest(range(0, len(features) + 1)) AS slot
  FROM valid WHERE label > 0)
SELECT CAST(a.slot AS INTEGER) AS slot_a, CAST(b.slot AS INTEGER) AS slot_b, count(*) AS n,
       CASE WHEN min(a.v) < max(a.v) AND min(b.v) < max(b.v) THEN corr(a.v, b.v) END AS correlation
FROM s a JOIN s b ON a.file_name = b.file_name AND a.line_no = b.line_no AND a.slot < b.slot
GROUP BY a.slot, b.slot
