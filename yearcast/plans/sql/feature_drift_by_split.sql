-- Per feature slot: train and test mean and stddev and their standardized mean difference.
WITH raw AS (
  SELECT 'train' AS split, * FROM train_lines UNION ALL SELECT 'test' AS split, * FROM test_lines),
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
  SELECT split, CAST(slot AS INTEGER) AS slot, avg(v) AS mean, stddev_samp(v) AS sd
  FROM (SELECT split, unnest(features) AS v, unnest(range(1, len(features) + 1)) AS slot FROM valid) GROUP BY ALL),
w AS (
  SELECT slot, max(mean) FILTER (WHERE split = 'train') AS train_mean, max(mean) FILTER (WHERE split = 'test') AS test_mean,
         max(sd) FILTER (WHERE split = 'train') AS train_stddev, max(sd) FILTER (WHERE split = 'test') AS test_stddev
  FROM s GROUP BY slot)
SELECT *, CASE WHEN sqrt((train_stddev ^ 2 + test_stddev ^ 2) / 2) > 0
               THEN (test_mean - train_mean) / sqrt((train_stddev ^ 2 + test_stddev ^ 2) / 2) END AS smd
FROM w
