-- Width-2 absolute-error bucket of every distinct predicted row.
WITH d AS (
  SELECT model, label, prediction, abs(prediction - label) AS difference
  FROM (SELECT DISTINCT * FROM scored_rows) WHERE prediction IS NOT NULL)
SELECT model, label, prediction, difference,
       difference - fmod(difference, 2.0) AS bucket_low,
       difference - fmod(difference, 2.0) + 2.0 AS bucket_high,
       CAST(difference - fmod(difference, 2.0) AS VARCHAR) || ' - ' || CAST(difference - fmod(difference, 2.0) + 2.0 AS VARCHAR) AS bucket
FROM d
