-- Each model's recomputed save name and whether it equals the current name.
WITH m AS (
  SELECT model, round(avg(abs(prediction - label)), 4) AS score,
         split_part(model, '_', 1) AS family,
         TRY_CAST(regexp_extract(model, '_([^_]*)$', 1) AS INTEGER) AS split_year
  FROM (SELECT DISTINCT * FROM scored_rows) GROUP BY model),
n AS (SELECT model, family || '_' || CAST(score AS VARCHAR) || '_' || CAST(split_year AS VARCHAR) AS stamped_name FROM m)
SELECT model, stamped_name, stamped_name = model AS matches FROM n
