-- Per model mse, rmse and mae over distinct rows; n = 0 when no prediction.
SELECT model, count(prediction) AS n,
       avg((prediction - label) * (prediction - label)) AS mse,
       sqrt(avg((prediction - label) * (prediction - label))) AS rmse,
       avg(abs(prediction - label)) AS mae
FROM (SELECT DISTINCT * FROM scored_rows) GROUP BY model
