-- Per delivery: export day from the path, hours to arrival, lateness and delivery number.
WITH raw AS (SELECT 'train' AS split, * FROM train_lines UNION ALL SELECT 'test' AS split, * FROM test_lines),
d AS (SELECT split, file_name, landed_at, count(*) AS n_lines FROM raw GROUP BY ALL),
e AS (SELECT *, CAST(strptime(regexp_extract(file_name, '^[^/]*/([0-9]{8})', 1), '%Y%m%d') AS DATE) AS export_day FROM d)
SELECT split, file_name, landed_at, export_day,
       (epoch_us(landed_at) - epoch_us(CAST(export_day AS TIMESTAMP))) / 3600000000.0 AS delay_hours,
       (epoch_us(landed_at) - epoch_us(CAST(export_day AS TIMESTAMP))) / 3600000000.0 > 48 AS late,
       CAST(row_number() OVER (PARTITION BY split, file_name ORDER BY landed_at) AS INTEGER) AS delivery,
       n_lines
FROM e
