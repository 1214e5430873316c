-- Per model and year: absolute-error statistics with position by year.
WITH d AS (
  SELECT model, label, abs(prediction - label) AS difference
  FROM (SELECT DISTINCT * FROM scored_rows) WHERE prediction IS NOT NULL),
g AS (
  SELECT model, label, avg(difference) AS mean_error, count(*) AS n, max(difference) AS max_error,
         min(difference) AS min_error, stddev_samp(difference) AS stddev_error
  FROM d GROUP BY model, label)
SELECT *, CAST(row_number() OVER (PARTITION BY model ORDER BY label) AS INTEGER) AS position FROM g
