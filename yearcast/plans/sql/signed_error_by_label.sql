-- Per model and year: count, mean, min and max of label - prediction.
SELECT model, label, count(*) AS n, avg(label - prediction) AS mean_residual,
       min(label - prediction) AS min_residual, max(label - prediction) AS max_residual
FROM (SELECT DISTINCT * FROM scored_rows) WHERE prediction IS NOT NULL GROUP BY model, label
