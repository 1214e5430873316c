-- The model with the lowest rmse; ties go to the smaller name.
WITH m AS (
  SELECT model, sqrt(avg((prediction - label) * (prediction - label))) AS rmse,
         avg(abs(prediction - label)) AS mae, count(prediction) AS n
  FROM (SELECT DISTINCT * FROM scored_rows) GROUP BY model)
SELECT model, rmse, mae, n FROM m WHERE n > 0 ORDER BY rmse, model LIMIT 1
