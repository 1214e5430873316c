-- Per model metrics without a label filter, above 1980 and above 1990.
WITH d AS (SELECT * FROM (SELECT DISTINCT * FROM scored_rows) WHERE prediction IS NOT NULL),
t AS (SELECT * FROM (VALUES (NULL), (1980.0), (1990.0)) AS v(threshold)),
k AS (SELECT d.*, CAST(t.threshold AS DOUBLE) AS threshold FROM d, t WHERE t.threshold IS NULL OR d.label > t.threshold)
SELECT model, threshold, count(*) AS n, avg((prediction - label) * (prediction - label)) AS mse,
       sqrt(avg((prediction - label) * (prediction - label))) AS rmse, avg(abs(prediction - label)) AS mae
FROM k GROUP BY model, threshold
