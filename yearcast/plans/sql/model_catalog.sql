-- Store entries with parsed family, mae and split year of saved models.
WITH p AS (
  SELECT dir_name, modified_at,
         regexp_matches(dir_name, '^(RandomForest|GBT|LinReg)_([0-9]+\.[0-9]+([eE][+-]?[0-9]+)?)_([0-9]+)$') AS m
  FROM model_dirs)
SELECT dir_name, m AS is_model,
       CASE WHEN m THEN regexp_extract(dir_name, '^([A-Za-z]+)_', 1) END AS family,
       CASE WHEN m THEN CAST(regexp_extract(dir_name, '_([^_]+)_', 1) AS DOUBLE) END AS mae,
       CASE WHEN m THEN CAST(regexp_extract(dir_name, '_([0-9]+)$', 1) AS INTEGER) END AS split_year,
       modified_at
FROM p
