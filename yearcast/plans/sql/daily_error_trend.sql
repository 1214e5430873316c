-- Per model and UTC day of scoring: count, mae and mean signed error.
SELECT model, CAST(timezone('UTC', scored_at) AS DATE) AS day, count(*) AS n,
       avg(abs(prediction - label)) AS mae, avg(prediction - label) AS mean_signed
FROM (SELECT DISTINCT * FROM scored_rows) WHERE prediction IS NOT NULL GROUP BY ALL
