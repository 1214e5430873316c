-- Per file delivered again: how its lines differ from those of the delivery before.
WITH raw AS (
  SELECT DISTINCT 'train' AS split, * FROM train_lines UNION ALL SELECT DISTINCT 'test' AS split, * FROM test_lines),
cur AS (SELECT split, file_name, line_no, landed_at, line FROM raw),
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
  SELECT split, file_name, line_no, landed_at, vals[1] AS label
  FROM (SELECT *, CAST(string_split(norm, ',') AS DOUBLE[]) AS vals FROM cls WHERE reason IS NULL)),
d AS (SELECT *, row_number() OVER (PARTITION BY split, file_name ORDER BY landed_at) AS delivery
      FROM (SELECT DISTINCT split, file_name, landed_at FROM raw)),
v AS (SELECT cur.*, delivery, label FROM cur JOIN d USING (split, file_name, landed_at)
      LEFT JOIN valid USING (split, file_name, line_no, landed_at)),
pairs AS (
  SELECT coalesce(n.split, o.split) AS split, coalesce(n.file_name, o.file_name) AS file_name,
         coalesce(n.delivery, o.delivery + 1) AS delivery, n.line AS new, o.line AS old, n.label AS new_label, o.label AS old_label
  FROM v AS n FULL JOIN v AS o
    ON n.split = o.split AND n.file_name = o.file_name AND n.line_no = o.line_no AND n.delivery = o.delivery + 1)
SELECT split, file_name, landed_at, delivery,
       count(new) AS n_lines,
       count(*) FILTER (old IS NULL) AS n_added,
       count(*) FILTER (new IS NULL) AS n_removed,
       count(*) FILTER (new <> old) AS n_changed,
       count(*) FILTER (new <> old AND new_label <> old_label) AS n_relabelled,
       count(*) FILTER (new <> old AND old_label IS NOT NULL AND new_label IS NULL) AS n_broken,
       count(*) FILTER (new <> old AND old_label IS NULL AND new_label IS NOT NULL) AS n_repaired
FROM pairs JOIN d USING (split, file_name, delivery)
WHERE delivery > 1
GROUP BY ALL
