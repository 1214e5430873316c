-- Labelled train scan rows with label above 1980.
WITH cl AS (SELECT *, regexp_replace(regexp_replace(line, '\r$', ''), ',+$', '') AS cleaned FROM train_lines),
nm AS (SELECT *, regexp_replace(regexp_replace(cleaned, '[ \t]*,[ \t]*', ',', 'g'), '^[ \t]+|[ \t]+$', '', 'g') AS norm,
              len(string_split(cleaned, ',')) AS n_fields FROM cl),
acc AS (
  SELECT file_name, line_no, CAST(string_split(norm, ',') AS DOUBLE[]) AS vals FROM nm
  WHERE n_fields >= 2 AND regexp_full_match(norm, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?(,[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)*'))
SELECT file_name, line_no, vals[1] AS label, vals[2:] AS features FROM acc WHERE vals[1] > 1980
