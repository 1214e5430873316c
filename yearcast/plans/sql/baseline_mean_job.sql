-- Mean-year baseline: label-only reads of current lines above 1990, test errors against the training mean.
WITH cur AS (
  SELECT 'train' AS split, file_name, line_no, arg_max(line, landed_at) AS line FROM train_lines GROUP BY ALL
  UNION ALL
  SELECT 'test' AS split, file_name, line_no, arg_max(line, landed_at) AS line FROM test_lines GROUP BY ALL),
h AS (SELECT split, regexp_replace(regexp_replace(split_part(line, ',', 1), '\r$', ''), '^[ \t]+|[ \t]+$', '', 'g') AS head FROM cur),
l AS (SELECT split, CAST(head AS DOUBLE) AS label FROM h WHERE regexp_full_match(head, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')),
k AS (SELECT * FROM l WHERE label > 1990),
tr AS (SELECT avg(label) AS train_mean, count(*) AS n_train FROM k WHERE split = 'train')
SELECT CAST(1990 AS DOUBLE) AS threshold, tr.train_mean, tr.n_train, count(k.label) AS n_test,
       avg((k.label - tr.train_mean) * (k.label - tr.train_mean)) AS mse,
       sqrt(avg((k.label - tr.train_mean) * (k.label - tr.train_mean))) AS rmse,
       avg(abs(k.label - tr.train_mean)) AS mae
FROM tr LEFT JOIN k ON k.split = 'test' GROUP BY tr.train_mean, tr.n_train
