-- The label of every raw train line, read from the text before the first comma.
WITH h AS (
  SELECT file_name, line_no,
         regexp_replace(regexp_replace(split_part(line, ',', 1), '\r$', ''), '^[ \t]+|[ \t]+$', '', 'g') AS head
  FROM train_lines)
SELECT file_name, line_no, CAST(head AS DOUBLE) AS label FROM h
WHERE regexp_full_match(head, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
