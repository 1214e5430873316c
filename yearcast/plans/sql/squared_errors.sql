-- Squared error of every distinct scored row.
SELECT model, label, prediction, scored_at, (prediction - label) * (prediction - label) AS difference_squared
FROM (SELECT DISTINCT * FROM scored_rows)
