-- Per model and decade of the true year: n, mae and rmse.
SELECT model, label - fmod(label, 10.0) AS decade, count(*) AS n, avg(abs(prediction - label)) AS mae,
       sqrt(avg((prediction - label) * (prediction - label))) AS rmse
FROM (SELECT DISTINCT * FROM scored_rows) WHERE prediction IS NOT NULL GROUP BY ALL
