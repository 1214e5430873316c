-- Per model width-2 error histogram positioned by bucket text.
WITH d AS (
  SELECT model, abs(prediction - label) AS difference
  FROM (SELECT DISTINCT * FROM scored_rows) WHERE prediction IS NOT NULL),
b AS (SELECT model, CAST(difference - fmod(difference, 2.0) AS VARCHAR) || ' - ' ||
                    CAST(difference - fmod(difference, 2.0) + 2.0 AS VARCHAR) AS bucket FROM d),
c AS (SELECT model, bucket, count(*) AS count FROM b GROUP BY model, bucket)
SELECT model, bucket, count,
       round(count / CAST(sum(count) OVER (PARTITION BY model) AS DOUBLE) * 100, 2) AS percent,
       CAST(row_number() OVER (PARTITION BY model ORDER BY bucket) AS INTEGER) AS position
FROM c
