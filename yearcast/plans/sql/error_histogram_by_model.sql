-- Per model width-2 error histogram with percent share and bucket position.
WITH d AS (
  SELECT model, abs(prediction - label) AS difference
  FROM (SELECT DISTINCT * FROM scored_rows) WHERE prediction IS NOT NULL),
b AS (SELECT model, difference - fmod(difference, 2.0) AS bucket_low FROM d),
c AS (SELECT model, bucket_low, count(*) AS count FROM b GROUP BY model, bucket_low)
SELECT model, bucket_low,
       CAST(bucket_low AS VARCHAR) || ' - ' || CAST(bucket_low + 2.0 AS VARCHAR) AS bucket,
       count,
       round(count / CAST(sum(count) OVER (PARTITION BY model) AS DOUBLE) * 100, 2) AS percent,
       CAST(row_number() OVER (PARTITION BY model ORDER BY bucket_low NULLS FIRST) AS INTEGER) AS position
FROM c
