-- Latest delivery of every train line, identical rows once.
SELECT file_name, line_no, arg_max(line, landed_at) AS line, max(landed_at) AS landed_at
FROM train_lines GROUP BY file_name, line_no
