-- Absolute error of every distinct scored row.
SELECT model, label, prediction, scored_at, abs(prediction - label) AS difference
FROM (SELECT DISTINCT * FROM scored_rows)
