-- Per model metrics, 4-decimal score and the save name it stamps.
WITH m AS (
  SELECT model, avg((prediction - label) * (prediction - label)) AS mse, avg(abs(prediction - label)) AS mae
  FROM (SELECT DISTINCT * FROM scored_rows) GROUP BY model),
s AS (
  SELECT model, sqrt(mse) AS rmse, mse, mae, round(mae, 4) AS score,
         split_part(model, '_', 1) AS family,
         TRY_CAST(regexp_extract(model, '_([^_]*)$', 1) AS INTEGER) AS split_year
  FROM m)
SELECT *, family || '_' || CAST(score AS VARCHAR) || '_' || CAST(split_year AS VARCHAR) AS stamped_name FROM s
